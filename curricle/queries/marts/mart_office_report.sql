SELECT
    plan.id AS up_id, edu_program_name, discipline_code, wp_title, unit_title, state_name,
    coalesce(description_flag, 0)::INTEGER AS description_flag,
    prerequisites_cnt, outcomes_cnt,
    coalesce(number_of_editors, 0) AS number_of_editors,
    'curriculum.example/work-program/' || wp_id AS link
FROM dim_plans AS plan
LEFT JOIN bridge_plan_disciplines AS bridge ON bridge.up_id = plan.id
LEFT JOIN mart_unit_statuses USING (wp_id)
LEFT JOIN dim_markup USING (discipline_code)
WHERE selection_year = 2022
