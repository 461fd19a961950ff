-- uses: unit_systems
WITH checks AS (
    SELECT item.id AS copy_id, item.circ_lib,
           shelf.id IS NULL AS no_call_number,
           place.id IS NULL AS no_location,
           made.id IS NULL AS no_creator,
           edited.id IS NULL AS no_editor,
           system_id IS NULL AS no_system,
           circ_modifier IS NULL AS null_modifier,
           place.id IS NOT NULL AND place.name IS NULL AS null_location_name,
           shelf.id IS NOT NULL AND coalesce(shelf.deleted, true) AS call_number_not_live,
           shelf.id IS NOT NULL AND shelf.label IS NULL AS null_label,
           shelf.id IS NOT NULL AND bib.id IS NULL AS no_bib,
           bib.id <= 0 AS placeholder_bib
    FROM item_copy item
    LEFT JOIN unit_systems USING (circ_lib)
    LEFT JOIN call_number shelf ON shelf.id = item.call_number
    LEFT JOIN record_entry bib ON bib.id = shelf.record
    LEFT JOIN copy_location place ON place.id = item.location
    LEFT JOIN usr made ON made.id = item.creator
    LEFT JOIN usr edited ON edited.id = item.editor
    WHERE NOT item.deleted
)
SELECT copy_id, reason, circ_lib
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (copy_id, circ_lib)) INTO NAME reason VALUE applies)
WHERE applies
