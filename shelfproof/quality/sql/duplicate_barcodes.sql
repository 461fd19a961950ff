SELECT id AS copy_id, barcode_key, count(*) OVER same AS sharing_copies,
       count(DISTINCT circ_lib) OVER same AS sharing_libraries, min(id) OVER same AS first_copy_id
FROM (SELECT *, upper(trim(barcode, ' ')) AS barcode_key FROM item_copy)
WHERE NOT deleted AND barcode_key <> ''
WINDOW same AS (PARTITION BY barcode_key)
QUALIFY sharing_copies > 1
