-- uses: report_rows
SELECT report_name, copy_id, call_number_label, barcodes, library_name FROM report_rows
