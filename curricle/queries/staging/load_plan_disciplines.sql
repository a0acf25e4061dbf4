SELECT
    fetch_id, plan_id AS constr_id, academic_plan_in_field_of_study AS dir_list,
    wp_in_academic_plan AS disc_list, fetched_at AS update_ts
FROM (
    SELECT *, [json_normalize(academic_plan_in_field_of_study), json_normalize(wp_in_academic_plan)] AS state
    FROM usable_plan_list_polls
)
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
