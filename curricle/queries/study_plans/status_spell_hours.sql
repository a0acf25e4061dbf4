-- The exact, sorted spell lengths that the estimated quantiles are measured against.
WITH starts AS (
    SELECT *
    FROM usable_plan_detail_polls
    QUALIFY [on_check] IS DISTINCT FROM lag([on_check]) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
), spells AS (
    SELECT on_check, lead(fetched_at) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id) - fetched_at AS span
    FROM starts
)
SELECT on_check AS status, list_sort(list(epoch(span) / 3600)) AS hours
FROM spells
WHERE span IS NOT NULL
GROUP BY ALL
