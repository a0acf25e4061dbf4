SELECT *, new_labor::BIGINT - old_labor AS labor_delta, CASE
    WHEN old_status IS DISTINCT FROM new_status AND old_labor IS DISTINCT FROM new_labor THEN 'both'
    WHEN old_status IS DISTINCT FROM new_status THEN 'status'
    ELSE 'labor'
END AS changed
FROM (
    SELECT
        fetch_id, constr_id, update_ts, lag(update_ts) OVER w AS previous_ts,
        lag(status) OVER w AS old_status, status AS new_status,
        lag(labor) OVER w AS old_labor, labor AS new_labor
    FROM (SELECT DISTINCT fetch_id, constr_id, update_ts, status, labor FROM plan_history)
    WINDOW w AS (PARTITION BY constr_id ORDER BY update_ts, fetch_id)
)
WHERE previous_ts IS NOT NULL
