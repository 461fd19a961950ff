WITH RECURSIVE lines(unit_id, line) AS (
    SELECT id, [id] FROM org_unit WHERE id = 1
    UNION ALL
    SELECT unit.id, list_append(line, unit.id)
    FROM org_unit unit JOIN lines ON unit.parent_ou = lines.unit_id
    WHERE unit.id <> 1
)
SELECT unit_id, depth, ancestor.id AS ancestor_id, ancestor.shortname AS ancestor_shortname,
       len(line) - 1 AS unit_depth
FROM (SELECT *, unnest(range(len(line))) AS depth FROM lines)
JOIN org_unit ancestor ON ancestor.id = line[depth + 1]
