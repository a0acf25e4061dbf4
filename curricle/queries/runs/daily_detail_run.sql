WITH runs(run, seen_before) AS (
    VALUES (1, TIMESTAMP '2023-04-01'), (2, TIMESTAMP 'infinity')
), plan_versions AS (
    SELECT run, fetch_id, constr_id, [status, labor::VARCHAR] AS state
    FROM load_plan_details JOIN runs ON update_ts < seen_before
    QUALIFY row_number() OVER (PARTITION BY run, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
), appended_plans AS (
    SELECT run, fetch_id
    FROM plan_versions SEMI JOIN detailed_directions USING (fetch_id)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY constr_id ORDER BY run)
), content_versions AS (
    SELECT run, fetch_id
    FROM load_plan_disciplines JOIN runs ON update_ts < seen_before
    QUALIFY row_number() OVER (PARTITION BY run, constr_id ORDER BY update_ts DESC, fetch_id DESC) = 1
), pairs AS (
    SELECT *
    FROM discipline_direction_pairs JOIN content_versions USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY run, constr_id, dir_constr_id ORDER BY age DESC) = 1
), appended(run, table_name) AS (
    SELECT run, 'dds.my_up' FROM appended_plans JOIN detailed_directions USING (fetch_id)
    UNION ALL
    SELECT run, 'dds.disc'
    FROM pairs
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY constr_id, dir_constr_id ORDER BY run)
), dimension_rows(table_name, first_seen) AS (
    SELECT 'dds.states', TIMESTAMP '-infinity' FROM discipline_states
    UNION ALL SELECT 'dds.levels', TIMESTAMP '-infinity' FROM degree_levels
    UNION ALL SELECT 'dds.units', min(update_ts) FROM load_unit_disciplines GROUP BY faculty_id
    UNION ALL
    SELECT 'dds.dirs', min(fetched_at)
    FROM listed_directions SEMI JOIN load_plan_disciplines USING (fetch_id)
    WHERE id IS NOT NULL
    GROUP BY id, year
    UNION ALL
    SELECT 'dds.editors', min(fetched_at)
    FROM editor_entries SEMI JOIN load_unit_disciplines USING (fetch_id, position)
    WHERE id IS NOT NULL
    GROUP BY id
), report AS (
    SELECT *, unnest(
        ['dds.states', 'dds.levels', 'dds.dirs', 'dds.units', 'dds.editors', 'dds.my_up', 'dds.disc']
    ) AS name
    FROM runs
)
SELECT
    run, name AS table_name,
    (SELECT count(*) FROM dimension_rows AS d WHERE d.table_name = name AND first_seen < seen_before)
    + (SELECT count(*) FROM appended AS a WHERE a.table_name = name AND a.run <= report.run) AS row_count
FROM report
