SELECT
    fetch_id, fetched_at, ap_isu_id, position::INTEGER AS position,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS id,
    item ->> 'direction_code' AS direction_code,
    item ->> 'edu_program_id' AS edu_program_id,
    item ->> 'edu_program_name' AS edu_program_name,
    item ->> 'faculty_name' AS faculty_name,
    item ->> 'training_period' AS training_period,
    item ->> 'selection_year' AS selection_year,
    nullif(json_normalize(item -> 'disciplines_blocks')::VARCHAR, 'null') AS disciplines_blocks
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, body -> '$.result[*]' AS items FROM usable_registry_responses)
)
