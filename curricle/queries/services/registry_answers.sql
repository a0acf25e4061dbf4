-- The batched fetch without its `batch`, whose values are random.
WITH newest AS (
    SELECT *, fetch_id IN (SELECT fetch_id FROM usable_registry_responses) AS is_usable
    FROM registry_responses
    QUALIFY row_number() OVER (PARTITION BY ap_isu_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT
    ap_isu_id,
    CASE
        WHEN fetch_id IS NULL THEN 'unanswered'
        WHEN is_usable THEN 'ok'
        WHEN http_status = 401 THEN 'unauthorized'
        ELSE 'failed'
    END AS outcome,
    CASE WHEN is_usable THEN json_array_length(body, '$.result')::INTEGER END AS records
FROM listed_registry_ids LEFT JOIN newest USING (ap_isu_id)
