-- uses: report_names, all_findings
WITH sizes AS (
    SELECT report_name, count(copy_id) AS found
    FROM report_names LEFT JOIN all_findings USING (report_name) GROUP BY ALL
), common AS (
    SELECT a.report_name AS name_a, b.report_name AS name_b, count(*) AS copies,
           count(*) FILTER (a.suppressed <> b.suppressed) AS split
    FROM all_findings a JOIN all_findings b USING (copy_id) GROUP BY ALL
)
SELECT a.report_name AS report_a, b.report_name AS report_b, coalesce(copies, 0) AS shared,
       a.found - shared AS only_a, b.found - shared AS only_b,
       shared / nullif(shared + only_a + only_b, 0) AS jaccard, coalesce(split, 0) AS half_dismissed
FROM sizes a
JOIN sizes b ON a.report_name < b.report_name
LEFT JOIN common ON name_a = a.report_name AND name_b = b.report_name
