WITH steps AS (
    SELECT
        fetch_id, plan_id, fetched_at,
        lag(fetch_id) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id) AS previous
    FROM usable_plan_list_polls
    QUALIFY previous IS NOT NULL
), sides AS (
    SELECT *, unnest([fetch_id, previous]) AS side, unnest(['added', 'removed']) AS if_alone FROM steps
)
SELECT sides.fetch_id, wp_id, sides.plan_id, sides.fetched_at AS changed_at, min(if_alone) AS change
FROM sides JOIN listed_disciplines AS listed ON listed.fetch_id = side
WHERE wp_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT side) = 1
