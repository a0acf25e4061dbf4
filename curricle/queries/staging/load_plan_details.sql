SELECT
    fetch_id, plan_id AS constr_id, ap_isu_id AS isu_id, on_check AS status, laboriousness AS labor,
    academic_plan_in_field_of_study AS dir_list, fetched_at AS update_ts
FROM plan_states
WHERE plan_id IN (SELECT plan_id FROM usable_plan_list_polls)
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
