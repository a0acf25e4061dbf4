WITH texts(field, id, value, max_length) AS (
    SELECT 'unit_title', unit_id, title, 100 FROM usable_unit_polls
    UNION SELECT 'username', id, username, 50 FROM editor_entries
    UNION SELECT 'first_name', id, first_name, 50 FROM editor_entries
    UNION SELECT 'last_name', id, last_name, 50 FROM editor_entries
    UNION SELECT 'email', id, email, 50 FROM editor_entries
    UNION SELECT 'isu_number', id, isu_number, 6 FROM editor_entries
)
SELECT field, id, value, length(value)::INTEGER AS length, max_length
FROM texts
WHERE length(value) > max_length
