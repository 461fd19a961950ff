-- uses: report_rows
SELECT report_name, row_no, system_id, bib_id, copy_id, call_number_label, format,
       creator_id, creator_email, editor_id, editor_email, library_name, circ_lib, marc, barcodes,
       deletor_id, deletor_email
FROM report_rows
WHERE row_no <= 15
