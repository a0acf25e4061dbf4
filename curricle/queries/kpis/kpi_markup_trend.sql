WITH days AS (
    SELECT unnest(generate_series(min(update_ts)::DATE, max(update_ts)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM load_annotations
), in_force AS (
    SELECT day, json_array_length(prerequisites) > 0 AND json_array_length(outcomes) > 0 AS is_marked
    FROM days JOIN load_annotations ON update_ts::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, discipline_code ORDER BY update_ts DESC, fetch_id DESC) = 1
)
SELECT day, count(*) AS codes, count(*) FILTER (is_marked) AS marked, marked / codes AS ratio
FROM in_force
GROUP BY day
