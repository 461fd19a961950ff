-- uses: open_findings
SELECT circ_lib,
       row_number() OVER (PARTITION BY circ_lib ORDER BY location_name NULLS LAST,
                          call_number_label NULLS LAST, copy_id) AS position,
       copy_id, location_name, call_number_label, barcode,
       string_agg(report_name, ',' ORDER BY report_name) AS reports
FROM open_findings
WHERE NOT deleted
GROUP BY circ_lib, copy_id, location_name, call_number_label, barcode
