-- uses: shelf_texts
WITH grid AS (
    SELECT field_name, keyword
    FROM unnest(['label', 'location', 'modifier']) fields(field_name),
         unnest(['dvd', 'vhs', 'video', 'movie', 'music', 'folk', 'classical', 'lp', 'large', 'lg',
                 'sight', 'cass', 'cas', 'aud', 'disc', 'disk', 'mus', 'cd']) keywords(keyword)
), texts AS (
    SELECT unnest(['label', 'location', 'modifier']) AS field_name,
           lower(unnest([call_number_label, location_name, circ_modifier])) AS content
    FROM shelf_texts
)
SELECT field_name, keyword, count(*) FILTER (contains(content, keyword)) AS hits,
       count(*) FILTER (contains(' ' || content, ' ' || keyword)) AS start_hits,
       count(*) FILTER (list_contains(regexp_extract_all(content, '[a-z]+'), keyword)) AS word_hits
FROM grid LEFT JOIN texts USING (field_name)
GROUP BY field_name, keyword
