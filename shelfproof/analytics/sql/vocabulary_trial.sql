-- uses: holdings_join, shelved_copies
WITH tested AS (
    SELECT copy_id, system_id, holding.bib_id,
           regexp_matches(lower(concat_ws(' ', '', holding.call_number_label, location_name)),
                          ' lp|large|lg|sight') AS loose,
           regexp_matches(lower(concat_ws('|', '', holding.call_number_label, location_name, '')),
                          '[^a-z](lp|lt|large print|large type|lg type|sight saving)[^a-z]')
               AS tight
    FROM holdings_join holding JOIN shelved_copies USING (copy_id)
    WHERE system_id IS NOT NULL AND holding.bib_id > 0 AND creator IN (SELECT id FROM usr)
      AND coalesce(format, '') NOT LIKE '%lpbook%'
)
SELECT copy_id, system_id, bib_id, IF(tight, 'added', 'dropped') AS outcome,
       EXISTS (SELECT 1 FROM ignore_list entry
               WHERE entry.copy_id = tested.copy_id AND entry.system_id IS NOT NULL
                 AND report_name = 'large_print_item_on_other_bib') AS suppressed
FROM tested
WHERE loose <> tight
