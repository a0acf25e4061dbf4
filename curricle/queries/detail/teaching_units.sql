SELECT wp_id, faculty_id AS unit_id
FROM load_unit_disciplines
QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY (update_ts, fetch_id, position) DESC) = 1
