-- uses: bib_formats
SELECT id AS bib_id FROM record_entry
EXCEPT
SELECT bib_id FROM bib_formats WHERE format LIKE '%lpbook%'
