SELECT DISTINCT ap_isu_id
FROM listed_directions SEMI JOIN newest_listings USING (fetch_id)
WHERE ap_isu_id IS NOT NULL
