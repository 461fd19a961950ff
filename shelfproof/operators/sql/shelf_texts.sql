-- uses: shelved_copies
SELECT copy_id, call_number_label, place.name AS location_name, circ_modifier
FROM shelved_copies JOIN copy_location place ON place.id = location
