-- The open findings with the columns that their reports show.
-- uses: open_findings
WITH kinds AS (
    SELECT *, report_name IN ('audio_item_on_other_bib', 'other_item_on_audio_bib') AS audio,
           NOT audio AND report_name <> 'eaudio_bib_with_items' AS shows_shelf,
           audio OR report_name IN ('dvd_mismatch', 'vhs_mismatch', 'video_mismatch')
               AS shows_editor,
           shows_editor OR report_name LIKE '%large_print%' AS shows_creator
    FROM open_findings
)
SELECT report_name, row_no, system_id, bib_id, copy_id, circ_lib, library_name,
       IF(shows_shelf, call_number_label, NULL) AS call_number_label,
       IF(shows_shelf, format, NULL) AS format,
       IF(audio, marc, NULL) AS marc, IF(audio, barcode, NULL) AS barcodes,
       made.id AS creator_id, made.email AS creator_email,
       edited.id AS editor_id, edited.email AS editor_email,
       removed.id AS deletor_id, removed.email AS deletor_email
FROM kinds
LEFT JOIN usr made ON made.id = IF(shows_creator, creator, NULL)
LEFT JOIN usr edited ON edited.id = IF(shows_editor, editor, NULL)
LEFT JOIN usr removed ON removed.id = IF(report_name = 'ebook_bib_with_items', bib_editor, NULL)
