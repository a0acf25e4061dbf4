SELECT direction_code, min(id) AS direction_id
FROM (
    SELECT
        field ->> 'number' AS direction_code,
        TRY_CAST(regexp_extract(field ->> 'id', '^ *[+-]?\d+ *$') AS BIGINT) AS id
    FROM (SELECT unnest(fields) AS field FROM detailed_directions SEMI JOIN load_plan_details USING (fetch_id))
)
WHERE direction_code IS NOT NULL AND id IS NOT NULL
GROUP BY ALL
