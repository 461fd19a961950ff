-- uses: copy_versions, flagged_versions
WITH timeline AS (
    SELECT copy_id, edit_id, edit_date, editor,
           row_number() OVER (PARTITION BY copy_id ORDER BY edit_date, edit_id NULLS FIRST) AS step
    FROM copy_versions
    WHERE edit_date IS NOT NULL AND copy_id IN (SELECT copy_id FROM copy_edits)
), flagged AS (
    SELECT report_name, timeline.copy_id, step,
           step - row_number() OVER (PARTITION BY report_name, timeline.copy_id
                                     ORDER BY step) AS run
    FROM timeline JOIN flagged_versions hit
        ON hit.copy_id = timeline.copy_id AND hit.edit_id IS NOT DISTINCT FROM timeline.edit_id
), runs AS (
    SELECT report_name, copy_id, run, min(step) AS opening, count(*) AS versions
    FROM flagged GROUP BY ALL
)
SELECT report_name, runs.copy_id,
       row_number() OVER (PARTITION BY report_name, runs.copy_id ORDER BY opening) AS episode_no,
       opener.edit_date AS opened_at, opener.editor AS opened_by,
       closer.edit_date AS closed_at, closer.editor AS closed_by, versions
FROM runs
JOIN timeline opener ON opener.copy_id = runs.copy_id AND opener.step = opening
LEFT JOIN timeline closer ON closer.copy_id = runs.copy_id AND closer.step = opening + versions
