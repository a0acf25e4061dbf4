SELECT
    wp_id, discipline_code, title, status, description IS NOT NULL AS described,
    min(fetched_at) OVER (PARTITION BY wp_id) AS first_seen, fetched_at AS last_seen
FROM listed_disciplines
WHERE wp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY (fetched_at, fetch_id, position) DESC) = 1
