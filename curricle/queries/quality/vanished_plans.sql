WITH seen AS (
    SELECT plan_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (
        SELECT plan_id, fetched_at FROM usable_plan_list_polls
        UNION ALL SELECT plan_id, fetched_at FROM usable_plan_detail_polls
    )
    GROUP BY ALL
)
SELECT
    seen.*, ((SELECT max(last_seen) FROM seen)::DATE - last_seen::DATE)::INTEGER AS days_silent,
    status AS last_status
FROM seen LEFT JOIN current_plans USING (plan_id)
WHERE ((SELECT max(last_seen) FROM seen)::DATE - last_seen::DATE) > 30
