-- Live copies whose barcode is not exactly fourteen digits.
SELECT id AS copy_id, circ_lib, barcode
FROM item_copy
WHERE NOT deleted AND coalesce(barcode, '') NOT RLIKE r'\A[0-9]{14}\z';
