-- uses: example_findings
SELECT report_name, replace(report_name, '-', ' ') AS title, system_id,
       row_number() OVER (PARTITION BY report_name, system_id ORDER BY copy_id) AS row_no,
       copy_id, circ_lib
FROM example_findings
QUALIFY row_no <= 15
