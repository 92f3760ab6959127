-- The next bus of every line at every polled stop.
SELECT * EXCLUDE (written_by_run) FROM next_bus_runs WHERE written_by_run = 2
