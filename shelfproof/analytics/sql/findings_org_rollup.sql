-- uses: open_findings, org_ancestor_at_depth
SELECT ancestor_id AS unit_id, depth, count(*) FILTER (circ_lib = ancestor_id) AS own_findings,
       count(copy_id) AS total_findings, count(DISTINCT copy_id) AS total_copies,
       count(DISTINCT bib_id) AS total_bibs
FROM org_ancestor_at_depth tree LEFT JOIN open_findings ON circ_lib = tree.unit_id
GROUP BY ancestor_id, depth
