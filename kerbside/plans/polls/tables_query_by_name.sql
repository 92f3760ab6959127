-- What the stored tables hold about each line.
SELECT line_id, line_label,
    (SELECT count(DISTINCT stop_id) FROM catalog_bootstrap WHERE line_id = l.line_id) AS stops,
    (SELECT count(DISTINCT stop_id) FROM catalog_bootstrap JOIN catalog_stops_dim USING (stop_id)
        WHERE line_id = l.line_id AND in_scope) AS stops_in_scope,
    (SELECT count(*) FROM silver_observations_load WHERE line_id = l.line_id) AS observations,
    (SELECT max(datetime_polling) FROM silver_observations_load WHERE line_id = l.line_id)
        AS last_observed_at,
    (SELECT count(*) FROM gold_eta_rebuild WHERE line_id = l.line_id) AS board_rows,
    (SELECT count(*) FROM gold_eta_rebuild WHERE line_id = l.line_id AND has_upcoming_bus)
        AS rows_with_bus,
    (SELECT count(*) FROM gold_eta_rebuild WHERE line_id = l.line_id AND is_stale) AS stale_rows
FROM catalog_lines_dim l
