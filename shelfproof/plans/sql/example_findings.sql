-- The open findings of the two example reports.
-- uses: unit_systems
WITH found AS (
    SELECT 'missing-circ-modifier' AS report_name, id AS copy_id, * FROM item_copy
    WHERE circ_modifier IS NULL OR regexp_full_match(circ_modifier, ' *')
    UNION ALL
    SELECT 'Malformed-barcodes', id, * FROM item_copy
    WHERE barcode IS NULL OR NOT regexp_full_match(barcode, '[0-9]{14}')
)
SELECT report_name, system_id, copy_id, circ_lib, barcode
FROM found
JOIN unit_systems USING (circ_lib)
ANTI JOIN (FROM ignore_list WHERE system_id IS NOT NULL) USING (report_name, copy_id)
WHERE NOT deleted
