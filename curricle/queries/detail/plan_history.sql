WITH promoted AS (
    SELECT *
    FROM load_plan_details
    QUALIFY row_number() OVER (
        PARTITION BY constr_id, update_ts::DATE + (update_ts::TIME > TIME '04:00')::INTEGER
        ORDER BY update_ts DESC, fetch_id DESC
    ) = 1
), appended AS (
    SELECT *
    FROM promoted SEMI JOIN detailed_directions USING (fetch_id)
    QUALIFY [status, labor::VARCHAR]
        IS DISTINCT FROM lag([status, labor::VARCHAR]) OVER (PARTITION BY constr_id ORDER BY update_ts)
)
SELECT fetch_id, position, constr_id, isu_id, status, labor, year, qualification, update_ts
FROM appended JOIN detailed_directions USING (fetch_id)
