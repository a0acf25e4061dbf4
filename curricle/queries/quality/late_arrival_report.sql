SELECT
    load_date,
    count(DISTINCT fetch_id) AS polls,
    count(*) - polls AS copies,
    count(DISTINCT fetch_id) FILTER (load_date > fetched_at::DATE) AS delayed,
    max(load_date - fetched_at::DATE)::INTEGER AS max_delay_days,
    count(DISTINCT fetch_id) FILTER (plan_id IS NOT NULL AND newest_loaded_earlier > fetched_at) AS out_of_order
FROM (
    SELECT *, max(fetched_at) OVER (
        PARTITION BY plan_id ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS newest_loaded_earlier
    FROM plan_detail_polls
)
GROUP BY load_date
