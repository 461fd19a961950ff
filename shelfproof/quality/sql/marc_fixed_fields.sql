SELECT id AS bib_id,
       nullif(marc[nullif(strpos(marc, '<leader>'), 0) + 8 + 6], '') AS record_type,
       nullif(marc[nullif(strpos(marc, '<leader>'), 0) + 8 + 7], '') AS bib_level,
       nullif(marc[nullif(strpos(marc, 'tag="008">'), 0) + 10 + 23], '') AS form_008,
       nullif(marc[nullif(strpos(marc, 'tag="006">'), 0) + 10 + 6], '') AS form_006,
       coalesce(contains(lower(marc), '<datafield tag="856" ind1="4" ind2="0">'), false)
           AS online_link,
       online_link AND regexp_matches(marc, '(?s)tag="008">.{23}[oqs]|tag="006">.{6}[oqs]')
           AS electronic
FROM record_entry
