SELECT
    fetch_id, wp_id AS constr_id, direction.id AS dir_constr_id, ap_isu_id AS dir_isu_id, discipline_code,
    status, discipline.title, description, discipline.fetched_at AS update_ts,
    [status, description] AS state,
    row_number() OVER (ORDER BY discipline.fetched_at, fetch_id, discipline.position, direction.position) AS age
FROM listed_disciplines AS discipline LEFT JOIN listed_directions AS direction USING (fetch_id)
WHERE wp_id IS NOT NULL
