SELECT DISTINCT *
FROM discipline_responses
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'discipline_responses')
