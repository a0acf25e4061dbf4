-- The state codes and their dashboard labels.
SELECT *
FROM (
    VALUES ('AC', 'одобрено'), ('AR', 'архив'), ('EX', 'на экспертизе'), ('RE', 'на доработке'), ('WK', 'в работе')
) AS states(code, state_name)
