SELECT
    fetch_id, fetched_at, load_date, position, editor_position, wp_id,
    TRY_CAST(regexp_extract(item ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS id,
    item ->> 'username' AS username,
    item ->> 'first_name' AS first_name,
    item ->> 'last_name' AS last_name,
    item ->> 'email' AS email,
    item ->> 'isu_number' AS isu_number
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS editor_position
    FROM (SELECT *, document -> '$.editors[*]' AS items FROM unit_documents)
)
