WITH starts AS (
    SELECT *, if(status IN ('AC', 'AR', 'EX', 'RE'), status, 'WK') AS state
    FROM listed_disciplines
    WHERE wp_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY wp_id ORDER BY fetched_at, fetch_id, position)
), moves AS (
    SELECT
        wp_id, state AS from_state, lead(state) OVER w AS to_state,
        epoch(lead(fetched_at) OVER w - fetched_at) / 86400 AS days
    FROM starts
    WINDOW w AS (PARTITION BY wp_id ORDER BY fetched_at, fetch_id, position)
)
SELECT
    from_state, to_state, count(*) AS transitions, count(DISTINCT wp_id) AS disciplines,
    avg(days) AS mean_days, max(days) AS max_days
FROM moves
WHERE to_state IS NOT NULL
GROUP BY ALL
