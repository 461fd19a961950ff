-- uses: open_findings
SELECT system_id, report_name, replace(report_name, '_', ' ') AS title, count(*) AS findings
FROM open_findings
GROUP BY ALL
