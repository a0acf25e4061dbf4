SELECT
    fetch_id, position, plan_id, ap_isu_id, title, academic_year, wp_id, work_programs,
    fetched_at AS update_ts
FROM year_documents
WHERE academic_year = '2023/2024'
    AND plan_id IN (SELECT plan_id FROM listed_directions SEMI JOIN newest_listings USING (fetch_id))
QUALIFY row_number() OVER (
    PARTITION BY plan_id, ap_isu_id, title, work_programs ORDER BY fetched_at, fetch_id, position
) = 1
