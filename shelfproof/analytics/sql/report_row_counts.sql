-- uses: report_names, all_findings, audit_run
SELECT report_name, count(copy_id) AS candidates,
       count(*) FILTER (all_findings.suppressed) AS suppressed,
       count(*) FILTER (NOT all_findings.suppressed) AS open_findings,
       count(DISTINCT audit_run.system_id) AS systems, count(row_no) AS shown
FROM report_names
LEFT JOIN all_findings USING (report_name)
LEFT JOIN audit_run USING (report_name, copy_id)
GROUP BY report_name
