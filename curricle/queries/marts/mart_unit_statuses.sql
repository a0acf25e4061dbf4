SELECT
    wp_id, discipline_code, wp_title, state_name, unit_title,
    (wp_description IS NOT NULL)::SMALLINT AS description_flag,
    count(editor_id) AS number_of_editors
FROM dim_disciplines
LEFT JOIN dim_units ON faculty_id = unit_id
LEFT JOIN bridge_discipline_editors USING (wp_id)
GROUP BY ALL
