WITH registry AS (
    SELECT
        id,
        TRY_CAST(regexp_extract(selection_year, '^ *[+-]?\d+ *$') AS INTEGER) AS registry_year,
        list_sum([
            TRY_CAST(regexp_extract(credits, '^ *[+-]?\d+ *$') AS BIGINT)
            FOR credits IN (disciplines_blocks ->> '$[*].disciplines[*].credits')
        ])::BIGINT AS registry_credits
    FROM registry_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, fetch_id, position) DESC) = 1
)
SELECT plan_id, ap_isu_id, year, labor, registry_year, registry_credits, CASE
    WHEN id IS NULL THEN 'not_in_registry'
    WHEN year IS DISTINCT FROM registry_year AND labor IS DISTINCT FROM registry_credits THEN 'both_differ'
    WHEN year IS DISTINCT FROM registry_year THEN 'year_differs'
    WHEN labor IS DISTINCT FROM registry_credits THEN 'credits_differ'
    ELSE 'match'
END AS verdict
FROM current_plans LEFT JOIN registry ON id = ap_isu_id
