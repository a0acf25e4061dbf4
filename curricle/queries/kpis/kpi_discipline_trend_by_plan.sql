WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(update_ts)), max(update_ts), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM load_plan_disciplines
), in_force AS (
    SELECT week_start, constr_id AS plan_id, fetch_id
    FROM weeks JOIN load_plan_disciplines ON update_ts::DATE < week_start + 7
    QUALIFY row_number() OVER (PARTITION BY week_start, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
), entries AS (
    SELECT fetch_id, wp_id, status, description
    FROM listed_disciplines
    WHERE wp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, wp_id ORDER BY position DESC) = 1
)
SELECT
    week_start, plan_id,
    count(wp_id) AS disciplines,
    count(*) FILTER (status = 'AC') AS approved,
    count(description) AS annotated,
    approved / nullif(disciplines, 0) AS approved_ratio,
    annotated / nullif(disciplines, 0) AS annotated_ratio
FROM in_force LEFT JOIN entries USING (fetch_id)
GROUP BY week_start, plan_id
