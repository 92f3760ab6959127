-- The full serving row of each stop, line and direction.
WITH sampled AS (
    SELECT line_id, day_type = 'LA' AS working, min(epoch(datetime_polling)) AS second
    FROM (SELECT * FROM arrival_history UNION ALL BY NAME SELECT * FROM silver_arrives_load)
    WHERE map_ok AND bus_id IS NOT NULL AND day_type IN ('LA', 'SA', 'FE')
    GROUP BY line_id, working, bus_id, floor(epoch(datetime_polling) / 60)),
measured AS (
    SELECT line_id, working, count(*) AS size, if(size >= 20, median(gap) / 60, NULL) AS minutes
    FROM (
        SELECT *, second - lag(second) OVER (PARTITION BY line_id, working ORDER BY second) AS gap
        FROM sampled)
    GROUP BY line_id, working)
SELECT stop_id, s.line_id, direction_id, line_label, stop_name, direction_text, name_a, name_b,
    destination, eta_seconds_1, bus_id_1, eta_seconds_2, bus_id_2, has_upcoming_bus, is_stale,
    origin_stop_notice, is_terminus, catalog_loaded_at,
    (SELECT day_type FROM service_calendar_load WHERE service_date = '2026-10-26') AS day_type,
    updated_at, d.minutes AS freq_observed_weekday_min, e.minutes AS freq_observed_weekend_min,
    coalesce(d.size, 0) AS freq_sample_size_weekday,
    coalesce(e.size, 0) AS freq_sample_size_weekend,
    alert_active, alert_header, alert_cause, alert_effect, alert_url
FROM served_stops_seed s
JOIN gold_arrivals_merge USING (stop_id, line_id, direction_id)
JOIN gold_alerts_merge USING (stop_id, line_id, direction_id)
LEFT JOIN measured d ON d.line_id = s.line_id AND d.working
LEFT JOIN measured e ON e.line_id = s.line_id AND NOT e.working
