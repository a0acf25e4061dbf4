SELECT id, type, name, wp_id
FROM paged_tools
SEMI JOIN (SELECT feed_id, max(run_date) AS run_date FROM usable_tool_pages GROUP BY ALL)
    USING (feed_id, run_date)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (page, fetched_at, fetch_id, position) DESC) = 1
