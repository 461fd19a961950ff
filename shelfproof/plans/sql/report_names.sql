SELECT unnest([
    'dvd_mismatch', 'vhs_mismatch', 'video_mismatch', 'music_mismatch',
    'large_print_item_on_other_bib', 'other_item_on_large_print_bib',
    'audio_item_on_other_bib', 'other_item_on_audio_bib',
    'eaudio_bib_with_items', 'ebook_bib_with_items'
]) AS report_name
