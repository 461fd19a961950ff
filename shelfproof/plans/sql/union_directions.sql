-- uses: video_mismatch, item_cues
SELECT copy_id, bib_id, IF(video_cue, 'item', 'bib') AS claimed_by
FROM video_mismatch JOIN item_cues USING (copy_id)
