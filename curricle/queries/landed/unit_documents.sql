SELECT
    fetch_id, fetched_at, load_date, unit_id, title, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS wp_id,
    json_normalize(item)::VARCHAR AS document
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, work_programs -> '$[*]' AS items FROM usable_unit_polls)
)
