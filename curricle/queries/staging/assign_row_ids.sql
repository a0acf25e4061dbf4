SELECT fetch_id, plan_id, delivery, row_number() OVER (ORDER BY delivery, fetched_at, fetch_id) AS row_id
FROM (SELECT *, if(load_date < DATE '2023-04-01', 1, 2) AS delivery FROM usable_plan_detail_polls)
