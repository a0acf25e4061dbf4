SELECT faculty_id, faculty_title AS unit_title
FROM load_unit_disciplines
QUALIFY row_number() OVER (PARTITION BY faculty_id ORDER BY update_ts DESC, fetch_id DESC) = 1
