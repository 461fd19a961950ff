-- uses: submissions_ingest
SELECT DISTINCT submission_id, copy_id, entry.report_name, received_at
FROM submissions_ingest entry JOIN submissions USING (submission_id)
