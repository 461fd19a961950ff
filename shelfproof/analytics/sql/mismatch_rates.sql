-- uses: report_names, open_findings, unit_systems
WITH counts AS (
    SELECT unit.id AS system_id, names.report_name,
           (SELECT count(*) FROM item_copy JOIN unit_systems USING (circ_lib)
            WHERE NOT deleted AND unit_systems.system_id = unit.id) AS live_copies,
           (SELECT count(DISTINCT copy_id) FROM open_findings finding
            WHERE NOT deleted AND finding.system_id = unit.id
              AND names.report_name IN ('all', finding.report_name)) AS flagged_copies
    FROM org_unit unit, (FROM report_names UNION ALL SELECT 'all') names
    WHERE parent_ou = 1
), rates AS (
    SELECT *, flagged_copies / nullif(live_copies, 0) AS rate FROM counts
)
SELECT *, CASE WHEN rate IS NOT NULL
               THEN rank() OVER (PARTITION BY report_name ORDER BY rate DESC NULLS LAST)
          END AS rate_rank
FROM rates
