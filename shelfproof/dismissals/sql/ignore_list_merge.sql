-- uses: submissions_ingest
WITH entries AS (
    SELECT *, 'stored' AS source FROM ignore_list
    UNION ALL
    SELECT report_name, system_id, copy_id, stored_at, 'submitted' FROM submissions_ingest
)
SELECT report_name, system_id, copy_id, count(*) AS entries,
       min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at,
       IF(count(DISTINCT source) = 1, min(source), 'both') AS origin
FROM entries
WHERE report_name IS NOT NULL AND system_id IS NOT NULL AND copy_id IS NOT NULL
GROUP BY report_name, system_id, copy_id
