SELECT
    member.key AS field,
    CASE
        WHEN member.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(member.type)
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(*) AS responses,
    count(*) / (SELECT count(*) FROM usable_discipline_responses) AS share,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM usable_discipline_responses, json_each(body) AS member
GROUP BY 1, 2
