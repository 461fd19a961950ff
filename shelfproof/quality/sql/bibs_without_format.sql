-- uses: shelved_copies, bib_formats
SELECT bib.id AS bib_id, count(copy_id) AS live_copies, count(DISTINCT circ_lib) AS libraries
FROM record_entry bib LEFT JOIN shelved_copies ON shelved_copies.bib_id = bib.id
WHERE NOT bib.deleted AND bib.id > 0 AND bib.id NOT IN (SELECT bib_id FROM bib_formats)
GROUP BY bib.id
