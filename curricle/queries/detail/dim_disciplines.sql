WITH newest AS (
    SELECT *, if(status IN ('AC', 'AR', 'EX', 'RE'), status, 'WK') AS code
    FROM listed_disciplines SEMI JOIN load_plan_disciplines USING (fetch_id)
    WHERE wp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY (fetched_at, fetch_id, position) DESC) = 1
)
SELECT
    wp_id, discipline_code, title AS wp_title, description AS wp_description, code AS wp_status, state_name,
    unit_id
FROM newest JOIN discipline_states USING (code) LEFT JOIN teaching_units USING (wp_id)
