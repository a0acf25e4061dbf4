SELECT *
FROM usable_plan_list_polls
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
