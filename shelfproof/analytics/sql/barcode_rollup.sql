-- uses: shelved_copies
SELECT bib_id, circ_lib, count(*) AS copies, string_agg(barcode, ',' ORDER BY barcode) AS barcodes
FROM shelved_copies
WHERE bib_id > 0 AND circ_lib IS NOT NULL
GROUP BY ALL
