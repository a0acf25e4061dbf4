WITH slots AS (
    SELECT
        wp_id,
        count(DISTINCT plan_id) FILTER (academic_year = '2022/2023') AS this_year,
        count(DISTINCT plan_id) FILTER (academic_year = '2023/2024') AS next_year
    FROM year_documents SEMI JOIN newest_year_polls USING (fetch_id)
    WHERE wp_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    unit_id,
    count(*) FILTER (this_year > 0 AND next_year > 0) AS continuing,
    count(*) FILTER (next_year = 0) AS ending,
    count(*) FILTER (this_year = 0) AS starting,
    sum(this_year)::BIGINT AS current_slots,
    sum(next_year)::BIGINT AS next_slots
FROM slots LEFT JOIN teaching_units USING (wp_id)
WHERE this_year + next_year > 0
GROUP BY ALL
