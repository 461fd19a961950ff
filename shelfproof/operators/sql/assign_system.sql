-- uses: unit_systems
SELECT item.id AS copy_id, circ_lib, system_id, name AS system_name, shortname AS system_shortname
FROM item_copy item JOIN unit_systems USING (circ_lib) JOIN org_unit ON org_unit.id = system_id
