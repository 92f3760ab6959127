-- Each line's median minutes between passages at the same stop.
SELECT line_id, count(*) AS gaps, count(DISTINCT stop_id) AS stops,
    if(gaps >= 20, median(gap), NULL) AS headway_min
FROM (
    SELECT *, (epoch_us(passed_at) - lag(epoch_us(passed_at)) OVER (
        PARTITION BY stop_id, line_id, direction_id ORDER BY passed_at)) / 6e7 AS gap
    FROM bus_passages
    WHERE direction_id IS NOT NULL)
WHERE gap <= 60
GROUP BY line_id
