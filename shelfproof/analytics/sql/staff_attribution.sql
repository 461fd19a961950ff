-- uses: open_findings
WITH copies AS (
    SELECT item.id IN (SELECT copy_id FROM open_findings) AS flagged,
           item.creator AS copy_creator, item.editor AS copy_editor,
           bib.creator AS bib_creator, bib.editor AS bib_editor
    FROM item_copy item
    LEFT JOIN call_number shelf ON shelf.id = item.call_number
    LEFT JOIN record_entry bib ON bib.id = shelf.record
    WHERE NOT item.deleted
)
SELECT user_id, staff_role, email, count(*) AS copies, count(*) FILTER (flagged) AS flagged_copies,
       count(*) FILTER (flagged) / count(*) AS rate
FROM (UNPIVOT copies ON COLUMNS(* EXCLUDE (flagged)) INTO NAME staff_role VALUE user_id)
JOIN usr ON usr.id = user_id
GROUP BY user_id, staff_role, email
