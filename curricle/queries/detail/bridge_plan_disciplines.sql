SELECT DISTINCT ap_isu_id AS up_id, wp_id
FROM held_disciplines JOIN listed_directions USING (fetch_id)
WHERE ap_isu_id IS NOT NULL
