-- uses: marc_fixed_fields
SELECT bib_id FROM marc_fixed_fields WHERE online_link
