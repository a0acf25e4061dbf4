SELECT
    plan_id, plan.status,
    count(wp_id) AS disciplines,
    count(*) FILTER (held.status = 'AC') AS approved,
    count(description) AS described,
    approved / nullif(disciplines, 0) AS approved_ratio,
    plan.status IS NOT DISTINCT FROM 'verified' AND approved < disciplines AS approved_too_early
FROM newest_listings
LEFT JOIN held_disciplines AS held USING (plan_id)
LEFT JOIN current_plans AS plan USING (plan_id)
GROUP BY plan_id, plan.status
