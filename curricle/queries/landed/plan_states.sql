SELECT
    *,
    [on_check, laboriousness::VARCHAR, json_normalize(academic_plan_in_field_of_study)::VARCHAR] AS state
FROM usable_plan_detail_polls
