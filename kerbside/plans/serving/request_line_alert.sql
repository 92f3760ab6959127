-- The answer to each request for a line's alert.
SELECT DISTINCT request_id,
    CASE WHEN lines = 0 THEN 'unknown_line' WHEN lines > 1 THEN 'ask_back'
         WHEN alert_active THEN 'alert' ELSE 'no_alert' END AS status,
    line_id, alert_header, alert_cause, alert_effect, alert_url
FROM requested_lines LEFT JOIN gold_alerts_merge USING (line_id)
WHERE intent = 'alert'
