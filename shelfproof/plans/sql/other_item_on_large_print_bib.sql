-- uses: report_rows
SELECT system_id, bib_id, copy_id, call_number_label, format, circ_lib, library_name,
       creator_id, creator_email
FROM report_rows
WHERE report_name = 'other_item_on_large_print_bib'
