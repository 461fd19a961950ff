-- Live bibs indexed under different formats, per system that holds them.
SELECT system.ancestor_id AS system_id, bib.id AS bib_id,
       count(*) AS copies, count(DISTINCT branch.ancestor_id) AS branches
FROM record_entry bib
JOIN call_number shelf ON shelf.record = bib.id
JOIN item_copy item ON item.call_number = shelf.id AND NOT item.deleted
JOIN unit_ancestors system ON system.unit_id = item.circ_lib AND system.depth = 1
LEFT JOIN unit_ancestors branch ON branch.unit_id = item.circ_lib AND branch.depth = 2
WHERE bib.id > 0 AND NOT bib.deleted AND bib.id IN (
    SELECT id FROM record_attr_flat WHERE attr = 'icon_format'
    GROUP BY id HAVING min(value) != max(value))
GROUP BY ALL;
