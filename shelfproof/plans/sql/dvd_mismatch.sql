-- uses: report_rows
SELECT system_id, bib_id, copy_id, call_number_label, format, creator_id, creator_email,
       editor_id, editor_email, library_name, circ_lib
FROM report_rows
WHERE report_name = 'dvd_mismatch'
