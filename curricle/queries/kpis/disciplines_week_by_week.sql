SELECT date_trunc('week', day)::DATE AS week_start, constr_id AS wp_id, status, described
FROM disciplines_day_by_day
QUALIFY day = max(day) OVER (PARTITION BY date_trunc('week', day))
