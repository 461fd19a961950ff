-- Live copies whose call number has been edited, so that their label may be out of date.
SELECT item.id AS copy_id, circ_lib, edits, last_edited_at
FROM item_copy item
JOIN (SELECT /*+ REBALANCE */ call_number_id,
             count(DISTINCT edit_id) AS edits, max(edit_date) AS last_edited_at
      FROM call_number_edits GROUP BY call_number_id) ON call_number_id = item.call_number
WHERE NOT deleted;
