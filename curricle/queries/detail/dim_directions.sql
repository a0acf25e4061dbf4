SELECT id AS constr_id, year AS selection_year, ap_isu_id AS isu_id, title
FROM listed_directions SEMI JOIN load_plan_disciplines USING (fetch_id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, year ORDER BY (fetched_at, fetch_id, position) DESC) = 1
