-- What each day of the history holds, however its files are laid out.
SELECT datetime_polling::DATE AS poll_date, count(*) AS row_count,
    count(DISTINCT h) AS distinct_rows, sum(eta_seconds)::BIGINT AS eta_sum,
    max(ingested_at) AS last_ingested_at
FROM arrival_history h
GROUP BY poll_date
