-- uses: shelved_copies, unit_systems
WITH counts AS (
    SELECT system_id, lower(regexp_extract(call_number_label, '[^ \t\r\n]+')) AS prefix,
           count(*) AS copies
    FROM shelved_copies JOIN unit_systems USING (circ_lib)
    WHERE prefix <> ''
    GROUP BY ALL
)
SELECT *, (sum(copies) OVER (PARTITION BY system_id))::BIGINT AS system_copies
FROM counts
QUALIFY 100 * copies >= system_copies
