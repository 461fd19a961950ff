SELECT report_name, regexp_replace(report_name, '[-_]', ' ', 'g') AS title, count(*) AS entries
FROM ignore_list
WHERE report_name IS NOT NULL
GROUP BY ALL
