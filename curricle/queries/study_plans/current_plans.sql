WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY plan_id) AS polls
    FROM usable_plan_detail_polls
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    plan_id, fetch_id, fetched_at, ap_isu_id, on_check AS status, laboriousness AS labor,
    year, qualification, title, polls
FROM newest LEFT JOIN (SELECT * FROM detailed_directions WHERE position = 1) USING (plan_id, fetch_id)
