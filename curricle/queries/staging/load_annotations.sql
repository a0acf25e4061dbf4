SELECT
    fetch_id, wp_id AS constr_id, title, code AS discipline_code, prerequisites, outcomes,
    fetched_at AS update_ts
FROM (
    SELECT
        *,
        TRY_CAST(regexp_extract(discipline_code, '^ *[+-]?\d+ *$') AS BIGINT) AS code,
        [json_normalize(prerequisites), json_normalize(outcomes)] AS state
    FROM usable_markup_polls
)
WHERE code IN (SELECT discipline_code FROM listed_disciplines)
QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code ORDER BY fetched_at, fetch_id)
