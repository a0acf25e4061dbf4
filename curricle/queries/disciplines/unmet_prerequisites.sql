WITH roles AS (
    SELECT plan_id, wp_id, role, skill FROM held_disciplines JOIN current_skills USING (wp_id)
), needs AS (
    SELECT *, NOT EXISTS (
        SELECT 1
        FROM roles AS other
        WHERE other.role = 'teaches'
            AND other.plan_id = own.plan_id AND other.skill = own.skill AND other.wp_id <> own.wp_id
    ) AS is_unmet
    FROM roles AS own
    WHERE role = 'needs'
)
SELECT
    plan_id, wp_id, count(*) AS needed, count(*) FILTER (is_unmet) AS unmet,
    min(skill) FILTER (is_unmet) AS first_unmet
FROM needs
GROUP BY ALL
HAVING unmet > 0
