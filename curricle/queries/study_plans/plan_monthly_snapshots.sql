SELECT as_of, plan_id, on_check AS status, laboriousness AS labor, fetched_at AS polled_at
FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2023-07-01', INTERVAL 1 MONTH) AS moments(as_of)
JOIN usable_plan_detail_polls ON fetched_at <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, plan_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
