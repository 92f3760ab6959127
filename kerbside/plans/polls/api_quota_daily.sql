-- Each day's actual and projected calls against the quota.
SELECT timezone('UTC', ingested_at)::DATE AS call_date, count(*) AS calls,
    count(DISTINCT resource_key) FILTER (resource_kind = 'arrives') AS polled_stops,
    polled_stops * 1440 AS projected_calls, projected_calls / 250000 AS quota_share,
    projected_calls > 200000 AS quota_warning
FROM (SELECT DISTINCT * FROM raw_arrivals UNION ALL SELECT DISTINCT * FROM raw_feeds)
WHERE resource_kind <> 'servicealerts'
GROUP BY call_date
