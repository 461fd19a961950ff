SELECT copy_id, edit_id, call_number, circ_lib, location, circ_modifier, editor, edit_date, deleted,
       count(*) OVER (PARTITION BY copy_id) AS edits
FROM (SELECT DISTINCT * FROM copy_edits)
QUALIFY row_number() OVER (PARTITION BY copy_id
                           ORDER BY edit_date DESC NULLS LAST, edit_id DESC) = 1
