-- uses: open_findings
SELECT id AS system_id, name AS system_name, shortname AS system_shortname
FROM org_unit
WHERE id IN (SELECT system_id FROM open_findings)
