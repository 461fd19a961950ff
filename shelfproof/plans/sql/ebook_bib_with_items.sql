-- uses: report_rows
SELECT system_id, bib_id, copy_id, call_number_label, format, library_name, circ_lib,
       deletor_id, deletor_email
FROM report_rows
WHERE report_name = 'ebook_bib_with_items'
