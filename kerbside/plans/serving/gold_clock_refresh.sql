-- The serving rows as they read at three later instants, although nothing has landed.
WITH instants(as_of) AS (
    VALUES (TIMESTAMPTZ '2026-10-26 09:02:00Z'), (TIMESTAMPTZ '2026-10-26 10:00:00Z'),
        (TIMESTAMPTZ '2026-10-30 23:00:00Z')),
shown AS (
    SELECT as_of, line_id, true AS active, alert_header, alert_cause, alert_effect, alert_url
    FROM silver_alerts_load, instants
    WHERE map_ok AND coalesce(active_period_start <= as_of, true)
        AND coalesce(active_period_end > as_of, true)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, line_id
        ORDER BY active_period_start DESC NULLS LAST, alert_id, feed_key) = 1)
SELECT as_of, stop_id, line_id, direction_id, updated_at, eta_seconds_1,
    epoch(as_of) - epoch(updated_at) > 180 AS is_stale, day_type,
    active IS NOT NULL AS alert_active, alert_header, alert_cause, alert_effect, alert_url
FROM gold_arrivals_merge CROSS JOIN instants
LEFT JOIN shown USING (as_of, line_id)
LEFT JOIN service_calendar_load ON service_date = (as_of AT TIME ZONE 'Europe/Madrid')::DATE
