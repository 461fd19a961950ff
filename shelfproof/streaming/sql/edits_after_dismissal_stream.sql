-- uses: submitted_dismissals
SELECT DISTINCT submission_id, edit_id, copy_id, report_name, received_at, edit_date, editor
FROM submitted_dismissals JOIN copy_edits USING (copy_id)
WHERE edit_date > received_at AND edit_date <= received_at + INTERVAL 7 DAYS
