SELECT *, TRY_CAST(regexp_extract(body ->> 'count', '^ *[+-]?\d+ *$') AS BIGINT) AS size
FROM usable_tool_pages
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date, page ORDER BY fetched_at DESC, fetch_id DESC) = 1
