SELECT DISTINCT *
FROM tool_pages
WHERE fetch_id NOT IN (SELECT fetch_id FROM quarantine_bad_payloads WHERE source = 'tool_pages')
