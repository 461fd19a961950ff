-- uses: unit_systems
SELECT system_id, bib.id AS bib_id, item.id AS copy_id, circ_lib, label AS call_number_label,
       CASE WHEN shelf.deleted IS NOT TRUE THEN 'bib'
            WHEN bib.deleted IS NOT TRUE THEN 'call_number' ELSE 'both' END AS cause,
       IF(bib.deleted, bib.editor, NULL) AS deletor_id,
       IF(bib.deleted, email, NULL) AS deletor_email
FROM item_copy item
JOIN unit_systems USING (circ_lib)
JOIN call_number shelf ON shelf.id = item.call_number
JOIN record_entry bib ON bib.id = shelf.record
LEFT JOIN usr ON usr.id = bib.editor
WHERE NOT item.deleted AND bib.id > 0 AND (bib.deleted OR shelf.deleted)
