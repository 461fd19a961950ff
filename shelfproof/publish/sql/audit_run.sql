-- uses: open_findings
SELECT report_name, system_id, shortname AS system_shortname, row_no, bib_id, copy_id, circ_lib,
       library_name
FROM open_findings JOIN org_unit ON org_unit.id = system_id
WHERE row_no <= 15
