-- uses: open_findings
SELECT system_id, row_no, bib_id, copy_id, edit_date
FROM open_findings
WHERE report_name = 'music_mismatch'
