-- uses: unit_systems, bib_formats
SELECT item.id AS copy_id, shelf.id AS call_number_id, bib.id AS bib_id, item.circ_lib,
       library.name AS library_name, system_id, shelf.label AS call_number_label,
       place.name AS location_name, circ_modifier, format,
       item.deleted IS FALSE AND shelf.deleted IS FALSE AND bib.deleted IS FALSE AS is_live
FROM item_copy item
JOIN call_number shelf ON shelf.id = item.call_number
JOIN record_entry bib ON bib.id = shelf.record
JOIN copy_location place ON place.id = item.location
JOIN org_unit library ON library.id = item.circ_lib
LEFT JOIN unit_systems USING (circ_lib)
LEFT JOIN bib_formats ON bib_formats.bib_id = bib.id
