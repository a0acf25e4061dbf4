WITH first_run AS (
    SELECT
        fetch_id, plan_id, fetched_at, state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY plan_id ORDER BY fetched_at, fetch_id) AS changed
    FROM plan_states
    WHERE load_date < DATE '2023-04-01'
), left_by_first_run AS (
    SELECT *
    FROM first_run
    WHERE changed
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
), second_run AS (
    SELECT
        poll.*, kept.state AS kept_state,
        kept.plan_id IS NOT NULL AND (poll.fetched_at, poll.fetch_id) < (kept.fetched_at, kept.fetch_id) AS late
    FROM plan_states AS poll LEFT JOIN left_by_first_run AS kept ON poll.plan_id = kept.plan_id
    WHERE load_date >= DATE '2023-04-01'
)
SELECT fetch_id, plan_id, 1 AS run, if(changed, 'stored', 'unchanged') AS outcome FROM first_run
UNION ALL
SELECT fetch_id, plan_id, 2, 'late' FROM second_run WHERE late
UNION ALL
SELECT fetch_id, plan_id, 2, if(state IS DISTINCT FROM coalesce(lag(state) OVER w, kept_state), 'stored', 'unchanged')
FROM second_run
WHERE NOT late
WINDOW w AS (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
