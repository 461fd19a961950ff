-- Each unit inside a system, walking down from the systems until another one begins.
WITH RECURSIVE below(circ_lib, system_id) AS (
    SELECT id, id FROM org_unit WHERE parent_ou = 1
    UNION
    SELECT unit.id, below.system_id
    FROM org_unit unit JOIN below ON unit.parent_ou = below.circ_lib
    WHERE unit.parent_ou <> 1
)
SELECT * FROM below
