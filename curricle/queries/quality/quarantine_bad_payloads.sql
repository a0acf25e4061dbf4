WITH polls(source, fetch_id, fetched_at, id, texts) AS (
    SELECT 'plan_list_polls', fetch_id, fetched_at, plan_id,
        [academic_plan_in_field_of_study, wp_in_academic_plan]
    FROM plan_list_polls
    UNION ALL
    SELECT 'plan_detail_polls', fetch_id, fetched_at, plan_id, [academic_plan_in_field_of_study]
    FROM plan_detail_polls
    UNION ALL SELECT 'unit_polls', fetch_id, fetched_at, unit_id, [work_programs] FROM unit_polls
    UNION ALL SELECT 'markup_polls', fetch_id, fetched_at, wp_id, [prerequisites, outcomes] FROM markup_polls
    UNION ALL SELECT 'plan_year_polls', fetch_id, fetched_at, plan_id, [work_programs] FROM plan_year_polls
), replies(source, fetch_id, fetched_at, http_status, body, wrapper) AS (
    SELECT 'discipline_responses', fetch_id, fetched_at, http_status, body, NULL FROM discipline_responses
    UNION ALL
    SELECT 'registry_responses', fetch_id, fetched_at, http_status, body, 'result' FROM registry_responses
    UNION ALL SELECT 'tool_pages', fetch_id, fetched_at, http_status, body, 'results' FROM tool_pages
), verdicts AS (
    SELECT source, fetch_id, fetched_at, CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN NOT json_valid(text) THEN 'not_json'
        WHEN json_type(text) <> 'ARRAY' THEN 'wrong_shape'
        WHEN NOT list_has_all(['OBJECT'], json_type(text, '$[*]')) THEN 'wrong_shape'
    END AS reason
    FROM (SELECT *, unnest(texts) AS text FROM polls)
    UNION ALL
    SELECT source, fetch_id, fetched_at, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'OBJECT' THEN 'wrong_shape'
        WHEN wrapper IS NULL THEN NULL
        WHEN json_type(body -> wrapper) IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
        WHEN NOT list_has_all(['OBJECT'], json_type(body -> wrapper, '$[*]')) THEN 'wrong_shape'
    END
    FROM replies
)
SELECT source, fetch_id, fetched_at, min(reason) AS reason
FROM verdicts
WHERE reason IS NOT NULL
GROUP BY ALL
