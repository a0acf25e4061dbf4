WITH starts AS (
    SELECT *
    FROM listed_disciplines
    WHERE wp_id IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY wp_id ORDER BY fetched_at, fetch_id, position)
), last_starts AS (
    SELECT *
    FROM starts
    QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY (fetched_at, fetch_id, position) DESC) = 1
)
SELECT
    wp_id, unit_id,
    (row_number() OVER (PARTITION BY unit_id ORDER BY fetched_at, wp_id))::INTEGER AS rank,
    status, fetched_at AS waiting_since,
    count(*) OVER (PARTITION BY unit_id) AS unit_waiting
FROM last_starts LEFT JOIN dim_disciplines USING (wp_id)
WHERE status IN ('EX', 'RE')
QUALIFY rank <= 5
