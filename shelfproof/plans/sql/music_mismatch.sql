-- uses: report_rows
SELECT system_id, bib_id, copy_id, call_number_label, format, circ_lib, library_name
FROM report_rows
WHERE report_name = 'music_mismatch'
