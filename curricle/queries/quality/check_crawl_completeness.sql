WITH sizes AS (
    SELECT feed_id, run_date, size AS declared, ceil(size / 10)::BIGINT AS expected_pages
    FROM (SELECT DISTINCT feed_id, run_date FROM tool_pages)
    LEFT JOIN (SELECT * FROM newest_pages WHERE page = 1 AND size >= 0) USING (feed_id, run_date)
), counted AS (
    SELECT
        *,
        expected_pages - (
            SELECT count(*)
            FROM newest_pages AS p
            WHERE p.feed_id = sizes.feed_id AND p.run_date = sizes.run_date AND page BETWEEN 1 AND expected_pages
        ) AS missing_pages,
        (
            SELECT count(DISTINCT id)
            FROM paged_tools AS t SEMI JOIN newest_pages USING (fetch_id)
            WHERE t.feed_id = sizes.feed_id AND t.run_date = sizes.run_date
        ) AS tools
    FROM sizes
)
SELECT *, coalesce(missing_pages = 0 AND tools = declared, false) AS complete FROM counted
