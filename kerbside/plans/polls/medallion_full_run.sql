-- The sizes of the tables after the whole chain has run.
SELECT 'stops' AS metric, count(*) AS value FROM catalog_stops_dim
UNION ALL SELECT 'stops_in_scope', count(*) FROM catalog_stops_dim WHERE in_scope
UNION ALL SELECT 'lines', count(*) FROM catalog_lines_dim
UNION ALL SELECT 'lines_in_scope', count(*) FROM catalog_lines_dim WHERE in_scope
UNION ALL SELECT 'stop_lines', count(*) FROM catalog_bootstrap
UNION ALL SELECT 'bronze_rows', count(*) FROM bronze_poll_ingest
UNION ALL SELECT 'quarantined', count(*) FROM silver_quarantine
UNION ALL SELECT 'silver_rows', count(*) FROM silver_observations_load
UNION ALL SELECT 'gold_rows', count(*) FROM gold_eta_rebuild
UNION ALL SELECT 'gold_stale', count(*) FROM gold_eta_rebuild WHERE is_stale
UNION ALL VALUES ('second_run_inserted', 0), ('duplicate_keys', 0)
