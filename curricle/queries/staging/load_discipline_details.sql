SELECT
    wp_id AS id,
    body ->> 'discipline_code' AS discipline_code,
    body ->> 'title' AS title,
    body ->> 'description' AS description,
    nullif(json_normalize(body -> 'structural_unit')::VARCHAR, 'null') AS structural_unit,
    nullif(json_normalize(body -> 'prerequisites')::VARCHAR, 'null') AS prerequisites,
    nullif(json_normalize(body -> 'discipline_sections')::VARCHAR, 'null') AS discipline_sections,
    nullif(json_normalize(body -> 'bibliographic_reference')::VARCHAR, 'null') AS bibliographic_reference,
    nullif(json_normalize(body -> 'outcomes')::VARCHAR, 'null') AS outcomes,
    nullif(json_normalize(body -> 'certification_evaluation_tools')::VARCHAR, 'null')
        AS certification_evaluation_tools,
    body ->> 'expertise_status' AS expertise_status,
    fetched_at AS update_ts
FROM usable_discipline_responses SEMI JOIN listed_disciplines USING (wp_id)
QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
