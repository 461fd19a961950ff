-- The true numbers behind the estimates of held and flagged titles.
-- uses: open_findings, shelved_copies, unit_systems
SELECT system_id, count(*) AS live_copies, count(DISTINCT bib_id) AS held_bibs,
       count(DISTINCT bib_id)
           FILTER (copy_id IN (SELECT copy_id FROM open_findings)) AS flagged_bibs
FROM shelved_copies JOIN unit_systems USING (circ_lib)
WHERE bib_id > 0
GROUP BY system_id
