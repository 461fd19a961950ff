-- uses: report_rows
SELECT system_id, bib_id, copy_id, call_number_label, format, library_name, circ_lib,
       creator_id, creator_email
FROM report_rows
WHERE report_name = 'large_print_item_on_other_bib'
