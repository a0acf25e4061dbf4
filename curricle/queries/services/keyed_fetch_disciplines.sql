WITH replies AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY wp_id ORDER BY fetched_at, fetch_id) AS attempt,
        count(*) OVER (PARTITION BY wp_id) AS recorded,
        CASE
            WHEN fetch_id IN (SELECT fetch_id FROM usable_discipline_responses) THEN 'ok'
            WHEN http_status = 404 THEN 'not_found'
            ELSE 'failed'
        END AS outcome
    FROM (SELECT DISTINCT * FROM discipline_responses)
), last_consumed AS (
    SELECT *
    FROM replies
    WHERE outcome <> 'failed' OR attempt IN (3, recorded)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY wp_id)
)
SELECT
    wp_id, coalesce(attempt, 0)::INTEGER AS attempts, coalesce(outcome, 'unanswered') AS outcome, fetch_id,
    CASE WHEN outcome = 'ok' THEN body ->> 'title' END AS title
FROM (SELECT DISTINCT wp_id FROM listed_disciplines WHERE wp_id IS NOT NULL)
LEFT JOIN last_consumed USING (wp_id)
