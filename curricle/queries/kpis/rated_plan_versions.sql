SELECT
    *,
    rank() OVER (PARTITION BY constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1 AS is_current,
    status = 'verified' AS is_approved,
    labor <> CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END AS is_incorrect
FROM plan_history
