SELECT
    fetch_id, fetched_at, plan_id, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS wp_id,
    TRY_CAST(regexp_extract(item ->> 'discipline_code', '^ *[+-]?\d+ *$') AS BIGINT) AS discipline_code,
    item ->> 'discipline_code' AS code_text,
    item ->> 'title' AS title,
    item ->> 'description' AS description,
    item ->> 'status' AS status
FROM (
    SELECT fetch_id, fetched_at, plan_id, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, wp_in_academic_plan -> '$[*]' AS items FROM usable_plan_list_polls)
)
