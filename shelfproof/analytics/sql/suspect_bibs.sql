-- uses: open_findings, shelved_copies
WITH stock AS (
    SELECT copy_id, count(*) OVER (PARTITION BY bib_id) AS live_copies
    FROM shelved_copies WHERE bib_id > 0
)
SELECT report_name, bib_id, format, live_copies, count(*) AS flagged_copies,
       count(DISTINCT system_id) AS systems
FROM open_findings JOIN stock USING (copy_id)
GROUP BY ALL
HAVING systems >= 2 AND 5 * flagged_copies >= 4 * live_copies
