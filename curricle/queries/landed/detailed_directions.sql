SELECT
    fetch_id, plan_id, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'year', '^ *[+-]?\d+ *$') AS INTEGER) AS year,
    item ->> 'qualification' AS qualification,
    item ->> 'title' AS title,
    item -> '$.field_of_study[*]' AS fields
FROM (
    SELECT fetch_id, plan_id, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, academic_plan_in_field_of_study -> '$[*]' AS items FROM usable_plan_detail_polls)
)
