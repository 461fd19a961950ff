-- uses: open_findings
SELECT report_name, system_id, row_no, bib_id, copy_id FROM open_findings WHERE row_no <= 15
