SELECT
    year, qualification,
    count(*) AS plans,
    count(*) FILTER (status = 'verified') AS approved,
    count(*) FILTER (labor <> CASE qualification WHEN 'bachelor' THEN 240 WHEN 'master' THEN 120 END) AS incorrect
FROM current_plans
GROUP BY ALL
