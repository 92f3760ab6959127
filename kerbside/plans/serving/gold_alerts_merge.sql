-- The alert columns of each serving row.
SELECT stop_id, line_id, direction_id, active IS NOT NULL AS alert_active,
    alert_header, alert_cause, alert_effect, alert_url
FROM served_stops_seed LEFT JOIN shown_alerts USING (line_id)
