SELECT 2023 AS selection_year, count(DISTINCT discipline_code) AS missing
FROM dim_markup AS markup
JOIN bridge_plan_disciplines ON wp_id = markup.id
JOIN dim_plans AS plan ON plan.id = up_id
WHERE plan.selection_year = 2023 AND 0 IN (prerequisites_cnt, outcomes_cnt)
