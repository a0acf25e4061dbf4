SELECT
    editor_id,
    count(DISTINCT wp_id) AS disciplines,
    count(DISTINCT wp_id) FILTER (editors = 1) AS sole_editor,
    count(DISTINCT wp_id) FILTER (wp_status IN ('WK', 'EX', 'RE')) AS unapproved,
    count(DISTINCT wp_id) FILTER (wp_status IS NOT NULL AND wp_description IS NULL) AS undescribed,
    count(DISTINCT up_id) AS plans
FROM (SELECT *, count(*) OVER (PARTITION BY wp_id) AS editors FROM bridge_discipline_editors)
LEFT JOIN dim_disciplines USING (wp_id)
LEFT JOIN bridge_plan_disciplines USING (wp_id)
GROUP BY ALL
