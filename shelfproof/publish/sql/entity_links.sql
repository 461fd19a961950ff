-- uses: report_rows
WITH urls AS (
    SELECT report_name, copy_id, MAP {
        'bib_id': base || '/cat/catalog/record/' || bib_id,
        'copy_id': base || '/cat/item/' || copy_id,
        'creator_id': base || '/circ/patron/' || creator_id || '/checkout',
        'editor_id': base || '/circ/patron/' || editor_id || '/checkout',
        'deletor_id': base || '/circ/patron/' || deletor_id || '/checkout',
        'creator_email': 'mailto:' || creator_email,
        'editor_email': 'mailto:' || editor_email,
        'deletor_email': 'mailto:' || deletor_email
    } AS links
    FROM report_rows
    JOIN (SELECT id AS system_id, 'https://' || shortname || '.catalog.example/eg/staff' AS base
          FROM org_unit) USING (system_id)
)
SELECT *
FROM (SELECT report_name, copy_id, unnest(map_keys(links)) AS column_name,
             unnest(map_values(links)) AS url
      FROM urls)
WHERE url IS NOT NULL
