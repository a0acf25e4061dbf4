SELECT
    phase, table_name,
    if(phase = 'stopped' AND table_name IN ('stg.op_dir', 'stg.disc_annot'), 0, row_count) AS row_count
FROM (SELECT *, unnest(['stopped', 'resumed', 'replayed']) AS phase FROM daily_ingest_run)
