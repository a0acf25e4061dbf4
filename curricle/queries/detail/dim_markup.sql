SELECT
    discipline_code, constr_id AS id, prerequisites, outcomes,
    json_array_length(prerequisites)::INTEGER AS prerequisites_cnt,
    json_array_length(outcomes)::INTEGER AS outcomes_cnt
FROM load_annotations
QUALIFY row_number() OVER (PARTITION BY discipline_code ORDER BY update_ts DESC, fetch_id DESC) = 1
