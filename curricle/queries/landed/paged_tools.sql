SELECT
    fetch_id, fetched_at, feed_id, run_date, page, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS id,
    item ->> 'type' AS type,
    item ->> 'name' AS name,
    TRY_CAST(regexp_extract(item ->> 'wp_id', '^ *[+-]?\d+ *$') AS BIGINT) AS wp_id
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, body -> '$.results[*]' AS items FROM usable_tool_pages)
)
