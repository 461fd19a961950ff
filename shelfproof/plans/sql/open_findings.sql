-- The findings that nobody has dismissed, numbered in working order.
-- uses: marked_findings
SELECT *, CASE WHEN report_name LIKE '%large_print%'
              THEN row_number() OVER (worklist ORDER BY edit_date DESC NULLS FIRST, copy_id)
              ELSE row_number() OVER (worklist ORDER BY bib_id, copy_id) END AS row_no
FROM marked_findings
WHERE NOT suppressed
WINDOW worklist AS (PARTITION BY report_name, system_id)
