WITH promoted AS (
    SELECT fetch_id, update_ts::DATE + (update_ts::TIME > TIME '04:00')::INTEGER AS run
    FROM load_plan_disciplines
    QUALIFY row_number() OVER (PARTITION BY constr_id, run ORDER BY update_ts DESC, fetch_id DESC) = 1
), candidates AS (
    SELECT *
    FROM discipline_direction_pairs JOIN promoted USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY constr_id, dir_constr_id, run ORDER BY age DESC) = 1
)
SELECT * EXCLUDE (state, age, run)
FROM candidates
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY constr_id, dir_constr_id ORDER BY run)
