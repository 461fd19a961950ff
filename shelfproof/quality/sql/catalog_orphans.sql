WITH pointers(table_name, column_name, target, missing_id) AS (
    SELECT 'item_copy', unnest(['call_number', 'circ_lib', 'location', 'creator', 'editor']),
           unnest(['call_number', 'org_unit', 'copy_location', 'usr', 'usr']),
           unnest([call_number, circ_lib, location, creator, editor])
    FROM item_copy
    UNION ALL
    SELECT 'record_entry', unnest(['creator', 'editor', 'merged_to']),
           unnest(['usr', 'usr', 'record_entry']), unnest([creator, editor, merged_to])
    FROM record_entry
    UNION ALL SELECT 'call_number', 'record', 'record_entry', record FROM call_number
    UNION ALL SELECT 'record_attr_flat', 'id', 'record_entry', id FROM record_attr_flat
    UNION ALL SELECT 'org_unit', 'parent_ou', 'org_unit', parent_ou FROM org_unit
), targets(target, missing_id) AS (
    SELECT 'call_number', id FROM call_number
    UNION ALL SELECT 'org_unit', id FROM org_unit
    UNION ALL SELECT 'copy_location', id FROM copy_location
    UNION ALL SELECT 'usr', id FROM usr
    UNION ALL SELECT 'record_entry', id FROM record_entry
)
SELECT table_name, column_name, missing_id, count(*) AS referring_rows
FROM pointers ANTI JOIN targets USING (target, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
