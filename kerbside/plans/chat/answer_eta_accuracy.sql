-- The minutes that each answer told, against the latest fresh estimate.
SELECT message_id, first_minutes AS told_minutes, datetime_polling AS polled_at,
    trunc(eta_seconds / 60)::INTEGER AS polled_minutes,
    told_minutes - polled_minutes AS error_minutes
FROM answer_bus_cards c
JOIN distinct_answers USING (message_id)
LEFT JOIN silver_observations_load o ON o.stop_id = try_cast(c.stop_id AS BIGINT)
    AND lower(o.line_label) = lower(c.line_label) AND eta_seconds IS NOT NULL
    AND epoch_us(sent_at) - epoch_us(datetime_polling) BETWEEN 0 AND 180000000
WHERE c.stop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY datetime_polling DESC, eta_seconds) = 1
