-- The stops whose name contains each searched text.
WITH searches AS MATERIALIZED (
    SELECT request_id, trim(strip_accents(upper(stop_text)), $blanks) AS needle
    FROM rider_requests
    WHERE intent = 'search' AND needle <> ''),
named AS MATERIALIZED (
    SELECT *, trim(strip_accents(upper(stop_name)), $blanks) AS name FROM catalog_stops_dim)
SELECT request_id, stop_id, stop_name, in_scope,
    count(*) OVER (PARTITION BY request_id) AS candidates
FROM searches JOIN named ON contains(name, needle)
