SELECT
    week_start, editor_id, username, first_name, last_name,
    count(*) AS disciplines,
    count(*) FILTER (status = 'AC') AS approved,
    count(*) FILTER (described) AS annotated,
    approved / disciplines AS approved_ratio,
    annotated / disciplines AS annotated_ratio
FROM disciplines_week_by_week
LEFT JOIN bridge_discipline_editors USING (wp_id)
LEFT JOIN dim_editors ON dim_editors.id = editor_id
GROUP BY week_start, editor_id, username, first_name, last_name
