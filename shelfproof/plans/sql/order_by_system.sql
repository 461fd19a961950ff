-- uses: cap_per_system
SELECT * FROM cap_per_system ORDER BY system_id, report_name, row_no
