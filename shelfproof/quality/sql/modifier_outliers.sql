-- uses: shelved_copies, unit_systems
WITH lent AS (
    SELECT copy_id, system_id, bib_id, lower(trim(circ_modifier, ' ')) AS modifier,
           count(*) OVER (PARTITION BY system_id, bib_id) AS group_copies
    FROM shelved_copies JOIN unit_systems USING (circ_lib)
    WHERE bib_id > 0 AND modifier <> ''
), usual AS (
    SELECT system_id, bib_id, modifier AS usual_modifier
    FROM lent GROUP BY ALL HAVING 4 * count(*) >= 3 * max(group_copies)
)
SELECT copy_id, system_id, bib_id, modifier, usual_modifier, group_copies
FROM lent JOIN usual USING (system_id, bib_id)
WHERE modifier <> usual_modifier
