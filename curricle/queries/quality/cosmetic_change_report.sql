SELECT
    plan_id,
    count(*) AS polls,
    count(*) FILTER (same_text) AS identical,
    count(*) FILTER (NOT same_text AND NOT is_version) AS respelled,
    count(*) FILTER (is_version) - 1 AS real_changes
FROM (
    SELECT
        plan_id,
        texts IS NOT DISTINCT FROM lag(texts) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id) AS same_text,
        fetch_id IN (SELECT fetch_id FROM load_plan_disciplines) AS is_version
    FROM (SELECT *, [academic_plan_in_field_of_study, wp_in_academic_plan] AS texts FROM usable_plan_list_polls)
)
GROUP BY ALL
