SELECT
    fetch_id, fetched_at, plan_id, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS id,
    TRY_CAST(regexp_extract(item ->> 'ap_isu_id', '^ *[+-]?\d+ *$') AS BIGINT) AS ap_isu_id,
    TRY_CAST(regexp_extract(item ->> 'year', '^ *[+-]?\d+ *$') AS INTEGER) AS year,
    item ->> 'year' AS year_text,
    item ->> 'title' AS title
FROM (
    SELECT fetch_id, fetched_at, plan_id, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, academic_plan_in_field_of_study -> '$[*]' AS items FROM usable_plan_list_polls)
)
