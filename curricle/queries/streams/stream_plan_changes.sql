SELECT fetch_id, plan_id, on_check AS status, laboriousness AS labor, fetched_at AS update_ts
FROM plan_states
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
