SELECT id, username, first_name, last_name, email, isu_number
FROM editor_entries SEMI JOIN load_unit_disciplines USING (fetch_id, position)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, fetch_id, position, editor_position) DESC) = 1
