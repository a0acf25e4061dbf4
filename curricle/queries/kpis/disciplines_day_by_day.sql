WITH days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM discipline_history
)
SELECT day, constr_id, status, description IS NOT NULL AS described
FROM days JOIN discipline_history ON update_ts::DATE <= day
QUALIFY row_number() OVER (PARTITION BY day, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
