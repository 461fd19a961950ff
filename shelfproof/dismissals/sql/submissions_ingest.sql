-- uses: clean_submissions
WITH ticked AS (
    SELECT submission_id, received_at, generate_subscripts(copy_ids, 1) AS position,
           regexp_extract(coalesce(unnest(copy_ids), ''),
                          '^[ \t\r\n\f\x0B]*([+-]?[0-9]+)', 1) AS digits
    FROM (SELECT DISTINCT * FROM submissions)
)
SELECT submission_id, position, report_name, system_id,
       CASE WHEN digits = '' THEN 0
            WHEN try_cast(digits AS BIGINT) IS NOT NULL THEN digits::BIGINT
            WHEN digits LIKE '-%' THEN -9223372036854775807 - 1
            ELSE 9223372036854775807 END AS copy_id,
       date_trunc('second', received_at) AS stored_at
FROM clean_submissions JOIN ticked USING (submission_id)
WHERE reason IS NULL
