-- The buses and alerts of each stop, line and direction after the whole stream.
SELECT * FROM gold_arrivals_merge JOIN gold_alerts_merge USING (stop_id, line_id, direction_id)
