SELECT DISTINCT *
FROM registry_responses
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'registry_responses')
