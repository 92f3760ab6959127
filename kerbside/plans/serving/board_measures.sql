-- Each serving row as minutes, today's frequency, its alert and one status.
SELECT stop_id, line_id, direction_id,
    trunc(eta_seconds_1 / 60)::INTEGER AS minutes_first_bus,
    trunc(eta_seconds_2 / 60)::INTEGER AS minutes_second_bus,
    (eta_seconds_1 < 30) IS TRUE AS arriving_now,
    CASE WHEN day_type = 'LA' THEN freq_observed_weekday_min
         WHEN day_type IN ('SA', 'FE') THEN freq_observed_weekend_min END AS current_frequency_min,
    alert_header AS alert_title, alert_cause, alert_effect,
    CASE WHEN alert_active THEN 'alert' WHEN is_stale THEN 'stale'
         WHEN origin_stop_notice THEN 'terminus' WHEN has_upcoming_bus THEN 'coming'
         ELSE 'no_bus' END AS service_status
FROM gold_stop_line_build
