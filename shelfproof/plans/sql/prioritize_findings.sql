-- uses: marked_findings
SELECT report_name, system_id,
       row_number() OVER (PARTITION BY report_name, system_id
                          ORDER BY edit_date DESC NULLS FIRST, copy_id) AS row_no,
       copy_id, edit_date
FROM marked_findings
WHERE NOT suppressed
QUALIFY row_no <= 15
