-- uses: open_findings, submissions_ingest
WITH ranked AS (
    SELECT report_name, system_id, copy_id, bib_id,
           row_number() OVER (worklist ORDER BY row_no) AS place,
           count(*) OVER worklist AS remaining
    FROM open_findings ANTI JOIN submissions_ingest USING (report_name, copy_id)
    WINDOW worklist AS (PARTITION BY report_name, system_id)
)
SELECT report_name, system_id, place AS row_no, copy_id, bib_id, remaining
FROM ranked
WHERE place <= 15
