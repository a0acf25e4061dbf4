WITH staged(table_name, source, row_count, key_count, newest_ts) AS (
    SELECT 'stg.dir_disc', 'plan_list_polls', count(*), count(DISTINCT constr_id), max(update_ts)
    FROM load_plan_disciplines
    UNION ALL
    SELECT 'stg.unit_disc', 'unit_polls', count(*), count(DISTINCT faculty_id), max(update_ts)
    FROM load_unit_disciplines
    UNION ALL
    SELECT 'stg.op_dir', 'plan_detail_polls', count(*), count(DISTINCT constr_id), max(update_ts)
    FROM load_plan_details
    UNION ALL
    SELECT 'stg.disc_annot', 'markup_polls', count(*), count(DISTINCT discipline_code), max(update_ts)
    FROM load_annotations
)
SELECT
    * EXCLUDE (source),
    (SELECT count(*) FROM quarantine_bad_payloads AS bad WHERE bad.source = staged.source) AS quarantined
FROM staged
