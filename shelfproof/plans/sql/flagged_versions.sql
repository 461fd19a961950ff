-- Every version of a copy, exported or edited, once for each report that flags it.
-- uses: copy_versions, unit_systems, bib_formats, shelved_copies, marc_fixed_fields
WITH joined AS (
    SELECT item.*, system_id, library.name AS library_name, bib.id AS bib_id, bib.marc,
           bib.editor AS bib_editor, shelf.label AS call_number_label, place.name AS location_name,
           format, single_format, electronic,
           lower(shelf.label) AS l, lower(place.name) AS n, lower(circ_modifier) AS m,
           coalesce(format, '') AS f,
           NOT bib.deleted AS bib_live,
           NOT item.deleted AND place.id IS NOT NULL AS placed,
           placed AND NOT shelf.deleted AS shelved,
           shelved AND bib.id > 0 AS catalogued,
           item.creator IN (SELECT id FROM usr) AS has_creator,
           item.creator IN (SELECT id FROM usr) AND item.editor IN (SELECT id FROM usr) AS staffed,
           bib.creator IN (SELECT id FROM usr) AS has_bib_creator,
           bib.editor IN (SELECT id FROM usr) AS has_bib_editor,
           bib.id IN (SELECT bib_id FROM shelved_copies) AS held
    FROM copy_versions item
    JOIN unit_systems USING (circ_lib)
    JOIN org_unit library ON library.id = item.circ_lib
    JOIN call_number shelf ON shelf.id = item.call_number
    JOIN record_entry bib ON bib.id = shelf.record
    JOIN marc_fixed_fields ON marc_fixed_fields.bib_id = bib.id
    LEFT JOIN copy_location place ON place.id = item.location
    LEFT JOIN bib_formats ON bib_formats.bib_id = bib.id
), texts AS (
    -- Spaces part the fields. The first form skips a null field, the second is null with it.
    SELECT *, concat_ws(' ', '', l, n, m) AS any_text, ' ' || l || ' ' || n || ' ' || m AS all_text,
           regexp_matches(l, 'cass|aud|disc|disk|mus|(^| )cd')
               OR regexp_matches(n, 'cas|aud|disc|disk|mus|(^| )cd') AS audio_cue,
           circ_modifier IN ('AudioBooks', 'CD') AS audio_loan
    FROM joined
), verdicts AS (
    SELECT *, MAP {
        'dvd_mismatch': catalogued AND staffed AND single_format AND (
            format NOT LIKE '%dvd%' AND any_text LIKE '% dvd%'
            OR format LIKE '%dvd%' AND NOT regexp_matches(all_text, ' dvd|movie|video')),
        'vhs_mismatch': catalogued AND staffed AND single_format AND (
            format NOT LIKE '%vhs%' AND any_text LIKE '%vhs%'
            OR format LIKE '%vhs%' AND NOT regexp_matches(all_text, 'vhs|movie|video')),
        'video_mismatch': catalogued AND staffed AND CASE
            WHEN regexp_matches(f, 'dvd|vhs|blu')
            THEN NOT regexp_matches(all_text, ' dvd|vhs|video|movie')
            ELSE regexp_matches(any_text, ' dvd|vhs|video|movie') END,
        'music_mismatch': catalogued AND CASE
            WHEN f LIKE '%music%'
            THEN NOT regexp_matches(l, 'music|(^| )folk|classical|readalong|singalong')
                AND NOT regexp_matches(n, 'music|readalong|singalong')
                AND NOT regexp_matches(m, 'music|cd')
            ELSE regexp_matches(l, 'music|(^| )folk|classical') AND l NOT LIKE '%folktale%'
                OR n LIKE '%music%' OR m LIKE '%music%' END,
        'large_print_item_on_other_bib': catalogued AND has_creator AND f NOT LIKE '%lpbook%'
            AND regexp_matches(concat_ws(' ', '', l, n), ' lp|large|lg|sight'),
        'other_item_on_large_print_bib': catalogued AND has_creator AND f LIKE '%lpbook%'
            AND NOT regexp_matches(' ' || l || ' ' || n, ' lp|large|lg|sight|s[.]s[.]'),
        'audio_item_on_other_bib': shelved AND bib_live AND staffed AND audio_loan AND audio_cue
            AND NOT regexp_matches(f, 'music|casaudiobook|cassette|cd|playaway|kit'),
        'other_item_on_audio_bib': catalogued AND bib_live AND staffed
            AND NOT audio_loan AND NOT audio_cue AND regexp_matches(marc, '(?s)<leader>.{6}i'),
        'eaudio_bib_with_items': bib_live AND has_bib_creator AND has_bib_editor AND electronic
            AND regexp_matches(marc, '(?s)<leader>.{6}i'),
        'ebook_bib_with_items': placed AND bib_live AND bib_id > 0 AND held AND electronic
            AND has_bib_editor AND bib_editor <> 1 AND regexp_matches(marc, '(?s)<leader>.{6}[at]')
            AND regexp_matches(marc, '(?s)<leader>.{7}[acdm]')
    } AS verdict
    FROM texts
)
SELECT * EXCLUDE (verdict)
FROM (SELECT *, unnest(map_keys(verdict)) AS report_name, unnest(map_values(verdict)) AS flagged
      FROM verdicts)
WHERE flagged
