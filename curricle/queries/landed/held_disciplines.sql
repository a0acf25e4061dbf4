SELECT *
FROM listed_disciplines SEMI JOIN newest_listings USING (fetch_id)
WHERE wp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plan_id, wp_id ORDER BY position DESC) = 1
