WITH newest AS (
    SELECT *
    FROM usable_markup_polls
    QUALIFY row_number() OVER (PARTITION BY wp_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT DISTINCT wp_id, role, TRY_CAST(regexp_extract(id, '^ *[+-]?\d+ *$') AS BIGINT) AS skill
FROM (
    SELECT wp_id, 'needs' AS role, unnest(prerequisites ->> '$[*].id') AS id FROM newest
    UNION ALL SELECT wp_id, 'teaches', unnest(outcomes ->> '$[*].id') FROM newest
)
WHERE skill IS NOT NULL
