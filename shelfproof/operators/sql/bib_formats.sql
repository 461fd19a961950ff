SELECT id AS bib_id, string_agg(value, ' ' ORDER BY value) AS format,
       count(*) AS format_rows, count(*) = 1 AS single_format
FROM record_attr_flat
WHERE attr = 'icon_format'
GROUP BY id
