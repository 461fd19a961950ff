WITH counts AS (
    SELECT 'item_copy' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM item_copy
    UNION ALL BY NAME
    SELECT 'call_number' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM call_number
    UNION ALL BY NAME
    SELECT 'record_entry' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM record_entry
    UNION ALL BY NAME
    SELECT 'record_attr_flat' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM record_attr_flat
    UNION ALL BY NAME
    SELECT 'copy_location' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM copy_location
    UNION ALL BY NAME
    SELECT 'usr' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM usr
    UNION ALL BY NAME
    SELECT 'org_unit' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM org_unit
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled)
