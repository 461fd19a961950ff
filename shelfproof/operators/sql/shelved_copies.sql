-- Live copies on live call numbers.
SELECT item.id AS copy_id, item.* EXCLUDE (id),
       shelf.record AS bib_id, shelf.label AS call_number_label
FROM item_copy item JOIN call_number shelf ON shelf.id = item.call_number
WHERE NOT item.deleted AND NOT shelf.deleted
