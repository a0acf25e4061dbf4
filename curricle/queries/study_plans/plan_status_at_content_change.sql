WITH states AS (
    SELECT plan_id AS constr_id, on_check AS status, laboriousness AS labor, fetched_at AS polled_at
    FROM usable_plan_detail_polls
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY plan_id, fetched_at)
)
SELECT
    fetch_id, contents.constr_id AS plan_id, update_ts, status, labor, polled_at,
    status IS NOT DISTINCT FROM 'verified'
        AND row_number() OVER (PARTITION BY contents.constr_id ORDER BY update_ts, fetch_id) > 1
        AS edited_while_approved
FROM load_plan_disciplines AS contents
ASOF LEFT JOIN states ON contents.constr_id = states.constr_id AND update_ts >= polled_at
