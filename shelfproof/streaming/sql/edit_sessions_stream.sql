WITH gaps AS (
    SELECT *, edit_date > lag(edit_date) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT * FROM copy_edits WHERE editor IS NOT NULL AND edit_date IS NOT NULL)
    WINDOW in_order AS (PARTITION BY editor ORDER BY edit_date, edit_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause)
                  OVER (PARTITION BY editor ORDER BY edit_date, edit_id) AS session_no
    FROM gaps
)
SELECT editor, min(edit_date) AS session_start, max(edit_date) AS session_end, count(*) AS edits,
       count(DISTINCT copy_id) AS copies, count(*) FILTER (deleted) AS deletions
FROM numbered
GROUP BY editor, session_no
