SELECT id AS call_number, record AS bib_id, label AS call_number_label,
       (SELECT string_agg(value, ' ' ORDER BY value) FROM record_attr_flat attribute
        WHERE attr = 'icon_format' AND attribute.id = record) AS format
FROM call_number
