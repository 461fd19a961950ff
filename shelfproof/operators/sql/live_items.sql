-- uses: shelved_copies
SELECT copy_id, call_number, bib_id, circ_lib
FROM shelved_copies
WHERE bib_id IN (SELECT id FROM record_entry WHERE id > 0 AND NOT deleted)
