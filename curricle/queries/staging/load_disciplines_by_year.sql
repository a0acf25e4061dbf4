SELECT plan_id, position, ap_isu_id, title, academic_year, wp_id, work_programs
FROM year_documents SEMI JOIN newest_year_polls USING (fetch_id)
WHERE academic_year = '2022/2023' AND plan_id IN (SELECT plan_id FROM usable_plan_list_polls)
