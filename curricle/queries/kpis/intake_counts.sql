SELECT
    basis,
    count(fetch_id) AS total,
    count(*) FILTER (is_approved) AS approved,
    count(*) FILTER (is_incorrect) AS incorrect
FROM (VALUES ('current'), ('all_versions')) AS bases(basis)
LEFT JOIN rated_plan_versions ON year = 2023 AND (is_current OR basis = 'all_versions')
GROUP BY ALL
