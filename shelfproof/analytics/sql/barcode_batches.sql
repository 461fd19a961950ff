-- uses: shelved_copies
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY bib_id, circ_lib ORDER BY barcode) AS place
    FROM shelved_copies
    WHERE bib_id > 0 AND circ_lib IS NOT NULL AND barcode IS NOT NULL
)
SELECT bib_id, circ_lib, ceil(place / 100)::BIGINT AS batch_no, count(*) AS copies,
       string_agg(barcode, ',' ORDER BY barcode) AS barcodes
FROM numbered
GROUP BY ALL
