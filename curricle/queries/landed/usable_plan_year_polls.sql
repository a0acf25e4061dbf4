SELECT DISTINCT *
FROM plan_year_polls
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'plan_year_polls')
