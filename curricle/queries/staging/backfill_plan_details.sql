SELECT fetch_id, poll.plan_id, fetched_at AS update_ts, if(outcome = 'stored', 'delete', 'insert') AS action
FROM usable_plan_detail_polls AS poll JOIN incremental_plan_details USING (fetch_id)
WHERE (outcome = 'stored') <> (fetch_id IN (SELECT fetch_id FROM stream_plan_changes))
