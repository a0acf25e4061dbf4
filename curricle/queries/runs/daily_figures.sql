WITH days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM plan_history
), plans AS (
    SELECT day, year = 2023 AS counted, is_approved, is_incorrect
    FROM days JOIN rated_plan_versions ON update_ts::DATE <= day
    QUALIFY rank() OVER (PARTITION BY day, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
), cases AS (
    SELECT 'approved_plans' AS kpi, day, counted, is_approved AS hit FROM plans
    UNION ALL SELECT 'incorrect_credits', day, counted, is_incorrect FROM plans
    UNION ALL SELECT 'annotated_disciplines', day, true, described FROM disciplines_day_by_day
    UNION ALL SELECT 'approved_disciplines', day, true, status = 'AC' FROM disciplines_day_by_day
)
SELECT kpi, day, count(*) FILTER (counted AND hit) AS hits, count(*) FILTER (counted) AS total
FROM cases
GROUP BY kpi, day
