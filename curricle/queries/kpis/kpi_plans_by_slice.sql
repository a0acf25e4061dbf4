WITH latest AS (
    SELECT *
    FROM rated_plan_versions LEFT JOIN dim_plans ON id = isu_id
    WHERE is_current AND position = 1
), members(constr_id, slice, member) AS (
    SELECT constr_id, 'total', NULL::VARCHAR FROM latest
    UNION ALL SELECT constr_id, 'level', qualification FROM latest
    UNION ALL SELECT constr_id, 'programme', edu_program_id::VARCHAR FROM latest
    UNION ALL SELECT constr_id, 'programme_unit', unit_id::VARCHAR FROM latest
    UNION ALL
    SELECT plan_id, 'academic_year', academic_year FROM newest_year_polls SEMI JOIN year_documents USING (fetch_id)
)
SELECT
    year, slice, member,
    count(*) AS plans,
    count(*) FILTER (is_approved) AS approved,
    count(*) FILTER (is_incorrect) AS incorrect,
    approved / plans AS approved_ratio,
    incorrect / plans AS incorrect_ratio
FROM latest JOIN members USING (constr_id)
GROUP BY year, slice, member
