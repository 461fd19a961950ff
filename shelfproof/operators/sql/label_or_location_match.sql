-- uses: shelf_texts
SELECT copy_id,
       regexp_matches(lower(call_number_label), '(^| )lp|large|lg|sight') AS in_label,
       regexp_matches(lower(location_name), '(^| )lp|large|lg|sight') AS in_location
FROM shelf_texts
WHERE in_label OR in_location
