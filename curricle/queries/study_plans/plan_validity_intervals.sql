WITH starts AS (
    SELECT *, row_number() OVER w AS number, count(*) OVER (PARTITION BY plan_id) AS total
    FROM usable_plan_detail_polls
    WINDOW w AS (PARTITION BY plan_id ORDER BY fetched_at, fetch_id)
    QUALIFY [on_check, laboriousness::VARCHAR] IS DISTINCT FROM lag([on_check, laboriousness::VARCHAR]) OVER w
)
SELECT
    plan_id, row_number() OVER w AS version, on_check AS status, laboriousness AS labor,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to, valid_to IS NULL AS is_current,
    coalesce(lead(number) OVER w, total + 1) - number AS polls
FROM starts
WINDOW w AS (PARTITION BY plan_id ORDER BY number)
