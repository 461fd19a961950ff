-- uses: all_findings, report_names
WITH dismissed AS (
    SELECT report_name, copy_id, count(*) AS entries, max(stored_at) AS last_stored_at,
           bool_and(system_id IS NULL) AS systemless
    FROM ignore_list
    WHERE report_name IS NOT NULL AND copy_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_name, copy_id, entries, last_stored_at,
       CASE WHEN report_name NOT IN (FROM report_names) THEN 'other_report'
            WHEN systemless THEN 'no_system'
            WHEN item.id IS NULL THEN 'unknown_copy'
            WHEN all_findings.bib_id IS NULL THEN 'obsolete'
            WHEN item.edit_date > last_stored_at THEN 'edited_since'
            ELSE 'active' END AS status
FROM dismissed
LEFT JOIN all_findings USING (report_name, copy_id)
LEFT JOIN item_copy item ON item.id = dismissed.copy_id
