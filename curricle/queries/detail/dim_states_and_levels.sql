SELECT
    'state' AS dimension, code, state_name AS name, NULL::BIGINT AS level_id, NULL::VARCHAR AS training_period,
    (SELECT count(DISTINCT wp_id) FROM listed_disciplines WHERE status = code) AS used_by
FROM discipline_states
UNION ALL
SELECT 'level', *, (SELECT count(DISTINCT plan_id) FROM detailed_directions WHERE qualification = code)
FROM degree_levels
