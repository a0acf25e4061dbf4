WITH polled(dimension, id, year, variant) AS (
    SELECT 'dirs', id, year, [ap_isu_id::VARCHAR, title] FROM listed_directions WHERE year IS NOT NULL
    UNION ALL SELECT 'units', unit_id, NULL, [title] FROM usable_unit_polls
    UNION ALL SELECT 'editors', id, NULL, [username, first_name, last_name, email, isu_number] FROM editor_entries
)
SELECT dimension, id, year, count(DISTINCT variant) AS variants
FROM polled
WHERE id IS NOT NULL
GROUP BY ALL
HAVING variants > 1
