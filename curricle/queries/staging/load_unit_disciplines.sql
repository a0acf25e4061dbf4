SELECT
    fetch_id, position, unit_id AS faculty_id, title AS faculty_title, wp_id, document AS disc_list,
    fetched_at AS update_ts
FROM unit_documents
QUALIFY row_number() OVER (PARTITION BY unit_id, document ORDER BY fetched_at, fetch_id, position) = 1
