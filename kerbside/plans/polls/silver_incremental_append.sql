-- Three runs of the silver load: on the early polls, on all, and on all again.
WITH early AS (
    SELECT count(*) AS total, max(ingested_at) AS mark FROM silver_observations_load
    WHERE ingested_at < TIMESTAMPTZ '2026-10-24 00:00:00Z'),
whole AS (SELECT count(*) AS total, max(ingested_at) AS mark FROM silver_observations_load)
SELECT 1 AS run_no,
    (SELECT count(*) FROM bronze_poll_ingest WHERE ingested_at < TIMESTAMPTZ '2026-10-24 00:00:00Z')
        AS polls_read,
    total AS inserted, total AS total_rows, mark AS high_water_mark
FROM early
UNION ALL
SELECT 2, (SELECT count(*) FROM bronze_poll_ingest WHERE coalesce(ingested_at > early.mark, true)),
    whole.total - early.total, whole.total, whole.mark
FROM early, whole
UNION ALL
SELECT 3, (SELECT count(*) FROM bronze_poll_ingest WHERE coalesce(ingested_at > mark, true)),
    0, total, mark
FROM whole
