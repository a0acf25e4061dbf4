SELECT
    id, direction_code, edu_program_id, edu_program_name, faculty_name, training_period, selection_year,
    fetched_at AS update_ts
FROM registry_records SEMI JOIN listed_registry_ids USING (ap_isu_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, fetch_id, position) DESC) = 1
