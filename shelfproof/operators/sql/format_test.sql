-- uses: bib_formats
SELECT id AS bib_id, format,
       CASE regexp_matches(format, 'dvd|vhs|blu')
           WHEN true THEN 'has' WHEN false THEN 'lacks' ELSE 'missing' END AS outcome
FROM record_entry LEFT JOIN bib_formats ON bib_id = id
