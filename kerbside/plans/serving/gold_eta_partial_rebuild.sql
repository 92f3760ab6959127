-- Each stop's rows from the last run that had any for it.
SELECT * FROM next_bus_runs
QUALIFY written_by_run = max(written_by_run) OVER (PARTITION BY stop_id)
