SELECT
    plan.id AS up_id, edu_program_name, level_name, selection_year, plan_unit.unit_title AS up_unit,
    discipline_code, wp_title, discipline_unit.unit_title AS disc_unit, state_name,
    tool.type AS tool_type, tool.id AS tool_id
FROM dim_plans AS plan
LEFT JOIN bridge_plan_disciplines AS bridge ON bridge.up_id = plan.id
LEFT JOIN dim_disciplines AS discipline USING (wp_id)
LEFT JOIN load_evaluation_tools AS tool USING (wp_id)
LEFT JOIN dim_units AS plan_unit ON plan_unit.faculty_id = plan.unit_id
LEFT JOIN dim_units AS discipline_unit ON discipline_unit.faculty_id = discipline.unit_id
WHERE CASE level_name
    WHEN 'бакалавриат' THEN selection_year > 2018
    WHEN 'магистратура' THEN selection_year > 2020
    WHEN 'специалитет' THEN true
END
