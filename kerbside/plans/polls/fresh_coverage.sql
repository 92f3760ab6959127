-- The share of the zone's stops that were fresh at each whole minute.
SELECT to_timestamp(instant) AS checked_at, count(DISTINCT stop_id) AS fresh_stops,
    scope_stops, fresh_stops / scope_stops AS coverage
FROM (SELECT stop_id, unnest(generate_series(second, second + 180)) AS instant
      FROM distinct_poll_times)
JOIN (SELECT stop_id, count(*) OVER () AS scope_stops FROM catalog_stops_dim WHERE in_scope)
    USING (stop_id)
WHERE instant % 60 = 0
GROUP BY instant, scope_stops
