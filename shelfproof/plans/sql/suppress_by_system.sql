-- uses: all_findings
SELECT report_name, copy_id, system_id, bib_id, suppressed AS dismissed_elsewhere
FROM all_findings ANTI JOIN ignore_list USING (report_name, copy_id, system_id)
