-- uses: single_format_copies
WITH texts AS (
    SELECT copy_id, format, unnest(['label', 'location', 'modifier']) AS field_name,
           lower(unnest([call_number_label, place.name, circ_modifier])) AS content
    FROM single_format_copies LEFT JOIN copy_location place ON place.id = location
), counts AS (
    SELECT field_name, token, format, count(DISTINCT copy_id) AS copies
    FROM (SELECT *, unnest(regexp_extract_all(content, '[a-z]+')) AS token FROM texts)
    GROUP BY ALL
), shares AS (
    SELECT format, count(*) / sum(count(*)) OVER () AS format_share
    FROM single_format_copies GROUP BY format
)
SELECT field_name, token, format, copies,
       copies / sum(copies) OVER (PARTITION BY field_name, token) AS confidence,
       confidence / format_share AS lift
FROM counts JOIN shares USING (format)
QUALIFY confidence >= 0.5 AND copies >= 5 AND format <> 'book'
