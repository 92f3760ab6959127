-- The size of each table when only bronze has been filled.
SELECT 'bronze_raw' AS table_name, 7 AS column_count, count(*) AS row_count FROM bronze_poll_ingest
UNION ALL
VALUES ('silver_arrival_observations', 9, 0), ('silver_stops_dim', 7, 0),
    ('silver_lines_dim', 6, 0), ('silver_stop_lines', 6, 0), ('gold_stop_line_eta_latest', 9, 0)
