SELECT
    'cdm.up_wp_statuses' AS table_name, count(*) AS row_count,
    count(*) FILTER (state_name = 'одобрено') AS approved_rows
FROM mart_plan_statuses
UNION ALL
SELECT 'cdm.su_wp_statuses', count(*), count(*) FILTER (state_name = 'одобрено') FROM mart_unit_statuses
UNION ALL
SELECT 'cdm.evaluation_tools', count(*), count(*) FILTER (state_name = 'одобрено') FROM mart_evaluation_tools
UNION ALL
SELECT 'cdm.disc_by_year', count(*), count(*) FILTER (state_name = 'одобрено') FROM mart_disciplines_by_year
