-- The exact counts that the sketches estimate.
SELECT year, period, count(*) AS mentions, count(DISTINCT wp_id) AS disciplines
FROM (
    SELECT wp_id, year, unnest([strftime(fetched_at, '%Y-%m'), 'all']) AS period
    FROM listed_disciplines
    LEFT JOIN (SELECT fetch_id, year FROM listed_directions WHERE position = 1) USING (fetch_id)
    WHERE wp_id IS NOT NULL
)
GROUP BY ALL
