WITH texts AS (
    SELECT item.id AS copy_id, lower(label) AS l, lower(name) AS n, lower(circ_modifier) AS m,
           concat_ws(' ', '', l, n) AS shelf_text, concat_ws(' ', '', l, n, m) AS any_text,
           -- False if the fields are all there, else null.
           l <> l OR n <> n AS shelf_unknown, l <> l OR n <> n OR m <> m AS any_unknown
    FROM item_copy item
    JOIN call_number shelf ON shelf.id = item.call_number
    JOIN copy_location place ON place.id = item.location
    WHERE NOT item.deleted
)
SELECT copy_id,
       any_text LIKE '% dvd%' OR any_unknown AS dvd_cue,
       any_text LIKE '%vhs%' OR any_unknown AS vhs_cue,
       regexp_matches(any_text, ' dvd|vhs|video|movie') OR any_unknown AS video_cue,
       regexp_matches(l, 'music|(^| )folk|classical') AND l NOT LIKE '%folktale%'
           OR n LIKE '%music%' OR m LIKE '%music%' AS music_cue,
       regexp_matches(shelf_text, ' lp|large|lg|sight') OR shelf_unknown AS large_print_cue,
       regexp_matches(shelf_text, 'aud|disc|disk|mus| cd')
           OR l LIKE '%cass%' OR n LIKE '%cas%' AS audio_cue,
       circ_modifier IN ('AudioBooks', 'CD') AS audio_modifier
FROM texts JOIN item_copy ON item_copy.id = copy_id
