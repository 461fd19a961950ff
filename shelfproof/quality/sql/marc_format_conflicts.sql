-- uses: marc_fixed_fields, bibs_with_live_items
WITH needs(formats, types) AS (VALUES
    (['book', 'lpbook', 'ebook'], ['a', 't']),
    (['dvd', 'vhs', 'blu-ray'], ['g']),
    (['cdaudiobook', 'casaudiobook', 'playaway', 'eaudio'], ['i']),
    (['cdmusic', 'casmusic'], ['j'])
)
SELECT DISTINCT bib_id, value AS format, record_type, live_copies
FROM bibs_with_live_items
JOIN marc_fixed_fields USING (bib_id)
JOIN record_attr_flat ON id = bib_id AND attr = 'icon_format'
JOIN needs ON list_contains(formats, value) AND NOT list_contains(types, record_type)
