-- uses: report_rows
SELECT system_id, bib_id, copy_id, marc, barcodes, creator_id, creator_email, editor_id,
       editor_email, circ_lib, library_name
FROM report_rows
WHERE report_name = 'audio_item_on_other_bib'
