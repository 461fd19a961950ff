WITH trimmed AS (
    SELECT submission_id, copy_ids,
           regexp_replace(
               regexp_replace(COLUMNS('report_name|system_id'),
                              '^[ \t\r\n\x00\x0B]+|[ \t\r\n\x00\x0B]+$', '', 'g'),
               '(?s)\\(.?)', '\1', 'g')
    FROM (SELECT DISTINCT * FROM submissions)
), typed AS (
    SELECT *, IF(regexp_full_match(system_id, '[0-9]+'), try_cast(system_id AS BIGINT), NULL) AS id
    FROM trimmed
)
SELECT submission_id,
       replace(replace(replace(replace(report_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               '"', '&quot;') AS report_name,
       id AS system_id, coalesce(len(copy_ids), 0) AS ticked_copies,
       CASE WHEN typed.report_name IS NULL THEN 'missing_report'
            WHEN typed.system_id IS NULL THEN 'missing_system'
            WHEN id IS NULL THEN 'invalid_system' END AS reason
FROM typed
