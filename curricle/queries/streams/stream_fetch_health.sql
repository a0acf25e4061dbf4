SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (is_usable) AS usable,
    count(*) FILTER (http_status = 200 AND NOT is_usable) AS bad_body,
    count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status IS NULL) AS no_reply,
    (requests - usable) / requests AS failure_ratio
FROM (
    SELECT DISTINCT *, fetch_id IN (SELECT fetch_id FROM usable_discipline_responses) AS is_usable
    FROM discipline_responses
)
GROUP BY hour_start
