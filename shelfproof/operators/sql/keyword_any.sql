-- uses: shelf_texts, item_cues
SELECT shelf_texts.* FROM shelf_texts JOIN item_cues USING (copy_id) WHERE video_cue
