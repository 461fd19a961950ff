-- uses: submissions_ingest
SELECT stored_at::DATE - days_back::INT AS window_start, system_id, report_name,
       count(DISTINCT submission_id) AS submissions, count(*) AS entries,
       count(DISTINCT copy_id) AS copies
FROM (SELECT *, unnest(range(7)) AS days_back FROM submissions_ingest)
GROUP BY ALL
