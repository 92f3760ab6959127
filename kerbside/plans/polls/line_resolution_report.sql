-- How many arrivals of each label each lookup resolves.
SELECT line_label, source, count(*) AS arrivals, count(DISTINCT stop_id) AS stops,
    max(datetime_polling) AS last_seen
FROM resolved_arrivals
GROUP BY ALL
