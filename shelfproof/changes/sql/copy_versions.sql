-- The exported copies, which have no edit_id, and the distinct edits.
SELECT id AS copy_id, * EXCLUDE (id), NULL::BIGINT AS edit_id FROM item_copy
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (logged_at) FROM copy_edits
