-- uses: submissions_ingest
SELECT * FROM ignore_list
UNION ALL
SELECT report_name, system_id, copy_id, stored_at FROM submissions_ingest
