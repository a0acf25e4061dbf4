WITH held AS (
    SELECT * FROM bridge_plan_disciplines JOIN dim_plans ON id = up_id
)
SELECT wp_id, 'total' AS slice, NULL::VARCHAR AS member, NULL::INTEGER AS year FROM dim_disciplines
UNION SELECT wp_id, 'discipline_unit', unit_id::VARCHAR, NULL FROM dim_disciplines
UNION SELECT wp_id, 'programme', edu_program_id::VARCHAR, selection_year FROM held
UNION SELECT wp_id, 'level', level_name, NULL FROM held
UNION SELECT wp_id, 'programme_unit', unit_id::VARCHAR, NULL FROM held
UNION
SELECT wp_id, 'academic_year', academic_year, NULL FROM year_documents SEMI JOIN newest_year_polls USING (fetch_id)
