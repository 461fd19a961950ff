-- Live copies that a checker found on a shelf that does not suit them.
SELECT item.id AS copy_id, circ_lib, failed_checks, last_failed_at
FROM item_copy item
JOIN (SELECT copy_id, count(*) AS failed_checks, max(checked_at) AS last_failed_at
      FROM shelf_checks WHERE NOT fits_shelf GROUP BY copy_id) failed ON failed.copy_id = item.id
WHERE NOT deleted;
