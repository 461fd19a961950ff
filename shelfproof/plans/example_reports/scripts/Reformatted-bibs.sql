-- Bibs whose formats have been edited, with the live copies that each system has on them.
CREATE TEMP TABLE reformatted_shelves AS
SELECT id AS call_number, record AS bib_id
FROM call_number
WHERE record > 0 AND record IN (SELECT DISTINCT bib_id FROM bib_edits WHERE formats IS NOT NULL);

SELECT system_id, bib_id, count(*) AS copies
FROM item_copy
JOIN reformatted_shelves USING (call_number)
JOIN unit_systems USING (circ_lib)
WHERE NOT deleted
GROUP BY system_id, bib_id;
