SELECT
    edu_program_name, selection_year, unit_title, level_name, up_id, state_name,
    count(DISTINCT discipline_code) AS state_count,
    count(wp_description) AS annotated
FROM dim_plans AS plan
JOIN bridge_plan_disciplines ON up_id = plan.id
JOIN dim_disciplines USING (wp_id)
LEFT JOIN dim_units ON faculty_id = plan.unit_id
WHERE level_id IS NOT NULL
GROUP BY ALL
