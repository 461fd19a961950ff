-- uses: bib_formats
SELECT bib_id, format FROM bib_formats WHERE single_format AND format IS NOT NULL
