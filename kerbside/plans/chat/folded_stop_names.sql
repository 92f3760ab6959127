-- The folded names of at least four characters in the zone.
SELECT trim(strip_accents(upper(stop_name)), $blanks) AS name_key, min(stop_id) AS stop_id,
    count(*) AS stop_count
FROM catalog_stops_dim
WHERE in_scope AND length(name_key) >= 4
GROUP BY name_key
