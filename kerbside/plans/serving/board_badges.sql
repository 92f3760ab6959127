-- Each serving row's rounded minutes and badges.
SELECT stop_id, line_id, direction_id,
    floor(eta_seconds_1 / 60 + 0.5)::INTEGER AS minutes_1,
    floor(eta_seconds_2 / 60 + 0.5)::INTEGER AS minutes_2,
    list_where(['stale', 'alert', 'terminus', 'coming', 'no_bus'],
        [is_stale, alert_active, origin_stop_notice, has_upcoming_bus, NOT has_upcoming_bus])
        AS badges
FROM gold_arrivals_merge JOIN gold_alerts_merge USING (stop_id, line_id, direction_id)
