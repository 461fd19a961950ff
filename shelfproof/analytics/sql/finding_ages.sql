-- The age of every dated open finding, from which the quantiles are estimated.
-- uses: open_findings
SELECT report_name, (SELECT max(edit_date)::DATE FROM item_copy) - edit_date::DATE AS age_days
FROM open_findings
WHERE edit_date IS NOT NULL
