-- uses: shelved_copies, single_format_bibs
SELECT * FROM shelved_copies JOIN single_format_bibs USING (bib_id) WHERE bib_id > 0
