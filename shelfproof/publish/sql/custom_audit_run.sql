-- uses: unit_systems
WITH used AS (
    FROM item_copy JOIN unit_systems USING (circ_lib) WHERE NOT deleted
), found AS (
    SELECT 'missing-circ-modifier' AS report_name, system_id, id AS copy_id,
           (SELECT count(*) FROM shelf_checks WHERE shelf_checks.copy_id = used.id) AS checks
    FROM used
    WHERE coalesce(replace(circ_modifier, ' ', ''), '') = '' AND NOT EXISTS (
        FROM ignore_list entry
        WHERE entry.copy_id = used.id AND entry.system_id IS NOT NULL
          AND entry.report_name = 'missing-circ-modifier')
    UNION ALL BY NAME
    SELECT 'Reformatted-bibs' AS report_name, system_id, record AS bib_id, count(*) AS copies
    FROM used JOIN call_number shelf ON shelf.id = used.call_number
    WHERE record > 0 AND EXISTS (FROM bib_edits WHERE bib_id = record AND formats IS NOT NULL)
    GROUP BY system_id, record
)
SELECT report_name, system_id,
       row_number() OVER (PARTITION BY report_name, system_id ORDER BY copy_id, bib_id) AS row_no,
       copy_id, checks, bib_id, copies
FROM found
