WITH in_force AS (
    SELECT week_start, dir_constr_id, status, description IS NOT NULL AS described
    FROM (SELECT DISTINCT week_start FROM disciplines_week_by_week)
    JOIN discipline_history ON update_ts::DATE < week_start + 7
    QUALIFY row_number() OVER (
        PARTITION BY week_start, constr_id, dir_constr_id ORDER BY update_ts DESC, fetch_id DESC
    ) = 1
)
SELECT
    week_start, dir_constr_id, selection_year, isu_id, title,
    count(*) AS disciplines,
    count(*) FILTER (status = 'AC') AS approved,
    count(*) FILTER (described) AS annotated,
    approved / disciplines AS approved_ratio,
    annotated / disciplines AS annotated_ratio
FROM in_force LEFT JOIN dim_directions ON dim_directions.constr_id = dir_constr_id
GROUP BY week_start, dir_constr_id, selection_year, isu_id, title
