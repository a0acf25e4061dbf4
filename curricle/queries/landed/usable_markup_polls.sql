SELECT DISTINCT *
FROM markup_polls
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'markup_polls')
