SELECT constr_id, fetch_id, update_ts, old_status, status AS new_status, CASE
    WHEN old_description IS NULL AND description IS NOT NULL THEN 'added'
    WHEN old_description IS NOT NULL AND description IS NULL THEN 'removed'
    WHEN old_description <> description THEN 'edited'
    ELSE 'none'
END AS description_change
FROM (
    SELECT *, lag(status) OVER w AS old_status, lag(description) OVER w AS old_description
    FROM (SELECT DISTINCT constr_id, fetch_id, update_ts, status, description FROM discipline_history)
    WINDOW w AS (PARTITION BY constr_id ORDER BY update_ts, fetch_id)
    QUALIFY row_number() OVER w > 1
)
WHERE old_status IS DISTINCT FROM status OR description_change <> 'none'
