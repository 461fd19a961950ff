-- uses: example_findings
SELECT * FROM example_findings WHERE report_name = 'Malformed-barcodes'
