WITH sides AS (
    SELECT
        id, load_date < DATE '2023-04-01' AS is_target,
        [username, first_name, last_name, email, isu_number] AS fields
    FROM editor_entries
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, is_target ORDER BY (fetched_at, fetch_id, position, editor_position) DESC
    ) = 1
), merged AS (
    SELECT id, first(fields ORDER BY is_target) AS winner, CASE
        WHEN bool_and(is_target) THEN 'kept'
        WHEN count(*) = 1 THEN 'inserted'
        WHEN count(DISTINCT fields) = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS action
    FROM sides
    GROUP BY id
)
SELECT
    id, winner[1] AS username, winner[2] AS first_name, winner[3] AS last_name, winner[4] AS email,
    winner[5] AS isu_number, action
FROM merged
