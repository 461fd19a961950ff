WITH RECURSIVE walks(bib_id, reached, visited) AS (
    SELECT id, merged_to, [id] FROM record_entry WHERE deleted
    UNION ALL
    SELECT bib_id, merged_to, list_append(visited, id)
    FROM walks JOIN record_entry ON id = reached
    WHERE deleted AND NOT list_contains(visited, id)
), ends AS (
    SELECT * FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY bib_id)
)
SELECT bib_id,
       CASE WHEN target.id IS NULL THEN 'dead_end' WHEN target.deleted THEN 'loop'
            ELSE 'resolved' END AS outcome,
       IF(outcome = 'resolved', reached, NULL) AS survivor_id,
       IF(outcome = 'resolved', len(visited), NULL) AS hops,
       (SELECT count(*) FROM item_copy item JOIN call_number shelf ON shelf.id = item.call_number
        WHERE NOT item.deleted AND shelf.record = bib_id) AS stranded_copies
FROM ends LEFT JOIN record_entry target ON target.id = reached
