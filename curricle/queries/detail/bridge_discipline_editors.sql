SELECT DISTINCT wp_id, id AS editor_id
FROM editor_entries
WHERE wp_id IS NOT NULL AND id IS NOT NULL
