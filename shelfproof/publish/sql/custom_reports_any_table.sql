-- uses: unit_systems
WITH found AS (
    SELECT 'Wrong-shelf' AS report_name, copy_id, circ_lib,
           count(*) AS failed_checks, max(checked_at) AS last_failed_at
    FROM item_copy JOIN shelf_checks ON copy_id = id
    WHERE NOT deleted AND NOT fits_shelf
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Check-spine-label' AS report_name, id AS copy_id, circ_lib,
           count(DISTINCT edit_id) AS edits, max(edit.edit_date) AS last_edited_at
    FROM item_copy item JOIN call_number_edits edit ON call_number_id = item.call_number
    WHERE NOT item.deleted
    GROUP BY ALL
)
SELECT report_name, system_id, copy_id, circ_lib, failed_checks, last_failed_at, edits,
       last_edited_at
FROM found
JOIN unit_systems USING (circ_lib)
ANTI JOIN (FROM ignore_list WHERE system_id IS NOT NULL) USING (report_name, copy_id)
