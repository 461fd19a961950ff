-- The findings on the exported copies, with all that is known about them.
-- uses: flagged_versions
SELECT *, EXISTS (
    SELECT 1 FROM ignore_list entry
    WHERE entry.report_name = finding.report_name AND entry.copy_id = finding.copy_id
      AND entry.system_id IS NOT NULL) AS suppressed
FROM flagged_versions finding
WHERE edit_id IS NULL
