-- uses: shelved_copies, marc_fixed_fields
SELECT bib_id, coalesce(shelves, 0) AS live_call_numbers, coalesce(copies, 0) AS live_copies,
       CASE WHEN copies > 0 THEN 'held' WHEN online_link THEN 'online' ELSE 'empty' END AS status
FROM marc_fixed_fields
JOIN record_entry ON id = bib_id
LEFT JOIN (SELECT record AS bib_id, count(*) AS shelves FROM call_number WHERE NOT deleted
           GROUP BY record) USING (bib_id)
LEFT JOIN (SELECT bib_id, count(*) AS copies FROM shelved_copies GROUP BY bib_id) USING (bib_id)
WHERE NOT deleted AND id > 0
