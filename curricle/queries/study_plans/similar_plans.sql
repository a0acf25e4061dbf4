WITH held AS (
    SELECT plan_id, wp_id, count(*) OVER (PARTITION BY plan_id) AS size FROM held_disciplines
)
SELECT a.plan_id AS plan_a, b.plan_id AS plan_b, count(*) AS shared, shared / (a.size + b.size - shared) AS similarity
FROM held AS a JOIN held AS b ON a.wp_id = b.wp_id AND a.plan_id < b.plan_id
GROUP BY a.plan_id, b.plan_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
