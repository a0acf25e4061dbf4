SELECT feed_id, run_date, page, position, id, type, wp_id
FROM paged_tools
SEMI JOIN newest_pages USING (fetch_id)
JOIN (SELECT feed_id, run_date, size FROM newest_pages WHERE page = 1) USING (feed_id, run_date)
WHERE page BETWEEN 1 AND ceil(size / 10)
