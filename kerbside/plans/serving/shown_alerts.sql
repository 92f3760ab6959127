-- The active alert that each line shows, and how many it has.
SELECT line_id, count(*) OVER (PARTITION BY line_id) AS active,
    alert_header, alert_cause, alert_effect, alert_url
FROM silver_alerts_load
WHERE map_ok AND (active_period_start IS NULL OR active_period_start <= $as_of)
    AND (active_period_end IS NULL OR active_period_end > $as_of)
QUALIFY row_number() OVER (
    PARTITION BY line_id ORDER BY active_period_start DESC NULLS LAST, alert_id, feed_key) = 1
