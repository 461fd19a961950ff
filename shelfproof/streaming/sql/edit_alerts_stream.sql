-- uses: flagged_versions
SELECT edit_id, report_name, copy_id, bib_id, system_id, editor, edit_date
FROM flagged_versions
ANTI JOIN (FROM ignore_list WHERE system_id IS NOT NULL) USING (report_name, copy_id)
WHERE edit_id IS NOT NULL
