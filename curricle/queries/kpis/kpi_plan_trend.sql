WITH days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM plan_history
), in_force AS (
    SELECT *
    FROM days JOIN rated_plan_versions ON update_ts::DATE <= day AND position = 1
    QUALIFY row_number() OVER (PARTITION BY day, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
)
SELECT
    day,
    count(*) FILTER (year = 2023) AS plans,
    count(*) FILTER (year = 2023 AND is_approved) AS approved,
    count(*) FILTER (year = 2023 AND is_incorrect) AS incorrect,
    approved / nullif(plans, 0) AS approved_ratio,
    incorrect / nullif(plans, 0) AS incorrect_ratio
FROM in_force
GROUP BY day
