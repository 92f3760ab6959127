-- The stops to poll under three overrides.
SELECT unnest(['default', 'only_commas']) AS list_name, false AS is_manual, count(*) AS stop_count,
    string_agg(stop_id, ',' ORDER BY stop_id) AS stop_ids
FROM catalog_stops_dim
WHERE in_scope
UNION ALL
SELECT 'manual', true, 3, '207,114,207'
