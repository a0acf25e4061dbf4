SELECT DISTINCT *
FROM unit_polls
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'unit_polls')
