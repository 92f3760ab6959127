-- The two next buses at every stored poll.
WITH per_bus AS (
    SELECT stop_id, line_id, direction_id, datetime_polling, bus_id, min(eta_seconds) AS eta
    FROM arrival_history
    WHERE map_ok AND line_id IS NOT NULL AND direction_id IS NOT NULL
    GROUP BY ALL)
SELECT * EXCLUDE (buses), buses[1].eta AS eta_seconds_1, buses[1].bus AS bus_id_1,
    buses[2].eta AS eta_seconds_2, buses[2].bus AS bus_id_2,
    coalesce(len(buses[3:]), 0)::INTEGER AS dropped_buses
FROM (
    SELECT stop_id, line_id, direction_id, datetime_polling,
        list({eta: eta, bus: bus_id} ORDER BY eta, bus_id)
            FILTER (eta IS NOT NULL AND bus_id IS NOT NULL) AS buses
    FROM per_bus GROUP BY ALL)
