-- uses: report_rows
SELECT * EXCLUDE (row_no) FROM report_rows
