-- uses: report_rows
SELECT system_id, bib_id, copy_id, circ_lib, library_name
FROM report_rows
WHERE report_name = 'eaudio_bib_with_items'
