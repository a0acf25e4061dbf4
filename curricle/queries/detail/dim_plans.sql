SELECT
    id, direction_id,
    TRY_CAST(regexp_extract(edu_program_id, '^ *[+-]?\d+ *$') AS BIGINT) AS edu_program_id,
    edu_program_name,
    (SELECT min(faculty_id) FROM dim_units WHERE unit_title = faculty_name) AS unit_id,
    level_id, level_name,
    TRY_CAST(regexp_extract(selection_year, '^ *[+-]?\d+ *$') AS INTEGER) AS selection_year
FROM load_plan_descriptions
LEFT JOIN dim_fields_of_study USING (direction_code)
LEFT JOIN degree_levels USING (training_period)
