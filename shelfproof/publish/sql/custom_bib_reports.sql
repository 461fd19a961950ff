-- uses: org_ancestor_at_depth
WITH found AS (
    SELECT 'Merged-bibs-still-held' AS report_name, id AS bib_id FROM record_entry
    WHERE deleted AND merged_to IS NOT NULL
    UNION ALL
    SELECT 'Bibs-with-several-formats', id FROM record_entry bib
    WHERE NOT deleted AND 2 <= (SELECT count(DISTINCT value) FROM record_attr_flat
                                WHERE id = bib.id AND attr = 'icon_format')
), places AS (
    SELECT unit_id AS circ_lib, max(ancestor_id) FILTER (depth = 1) AS system_id,
           max(ancestor_id) FILTER (depth = 2) AS branch_id
    FROM org_ancestor_at_depth GROUP BY unit_id
)
SELECT report_name, system_id,
       row_number() OVER (PARTITION BY report_name, system_id ORDER BY bib_id) AS row_no,
       bib_id, count(*) AS copies, count(DISTINCT branch_id) AS branches
FROM found
JOIN call_number shelf ON shelf.record = bib_id
JOIN item_copy item ON item.call_number = shelf.id
JOIN places USING (circ_lib)
WHERE bib_id > 0 AND NOT item.deleted AND system_id IS NOT NULL
GROUP BY report_name, system_id, bib_id
QUALIFY row_no <= 15
