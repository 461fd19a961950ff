SELECT id AS call_number, record AS bib_id, label AS call_number_label
FROM call_number
WHERE regexp_matches(lower(label), 'music|(^| )folk|classical')
  AND lower(label) NOT LIKE '%folktale%'
