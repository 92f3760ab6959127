-- The alerts of every line after the whole stream.
SELECT line_id, (SELECT count(*) FROM silver_alerts_load s WHERE s.line_id = r.line_id)
        AS listed_alerts,
    coalesce(active, 0) AS active_alerts, active IS NOT NULL AS alert_active,
    alert_header, alert_cause, alert_effect, alert_url
FROM route_labels r LEFT JOIN shown_alerts USING (line_id)
