SELECT plan_id, position, wp_id, discipline_code, status, id AS direction_id, year
FROM listed_disciplines FULL JOIN listed_directions USING (fetch_id, plan_id, position)
WHERE fetch_id IN (SELECT fetch_id FROM newest_listings)
