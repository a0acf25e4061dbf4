SELECT *
FROM usable_plan_year_polls
QUALIFY row_number() OVER (PARTITION BY plan_id, academic_year ORDER BY fetched_at DESC, fetch_id DESC) = 1
