-- Live copies without a loan type, and how often each was checked at the shelf.
CREATE TEMP VIEW check_counts AS
SELECT copy_id, count(*) AS checks FROM shelf_checks GROUP BY copy_id;

SELECT item.id AS copy_id, item.circ_lib, coalesce(checks, 0) AS checks
FROM item_copy item
LEFT JOIN check_counts ON check_counts.copy_id = item.id
WHERE NOT item.deleted AND coalesce(trim(item.circ_modifier), '') = '';
