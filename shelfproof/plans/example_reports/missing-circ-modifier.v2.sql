-- Live copies without a loan type.
SELECT id AS copy_id, circ_lib, barcode, circ_modifier
FROM item_copy
WHERE NOT deleted AND coalesce(trim(circ_modifier), '') = '';
