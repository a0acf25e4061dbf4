WITH texts(field, value, fetched_at) AS (
    SELECT 'discipline_code', code_text, fetched_at FROM listed_disciplines
    UNION ALL SELECT 'year', year_text, fetched_at FROM listed_directions
    UNION ALL SELECT 'edu_program_id', edu_program_id, fetched_at FROM registry_records
    UNION ALL SELECT 'selection_year', selection_year, fetched_at FROM registry_records
)
SELECT field, value, count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM texts
WHERE value IS NOT NULL AND (
    NOT regexp_full_match(value, ' *[+-]?\d+ *')
    OR TRY_CAST(value AS BIGINT) IS NULL
    OR (field LIKE '%year' AND TRY_CAST(value AS INTEGER) IS NULL)
)
GROUP BY ALL
