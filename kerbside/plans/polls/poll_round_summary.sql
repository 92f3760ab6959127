-- The arrival calls of each minute.
WITH calls AS (
    SELECT DISTINCT *, if(api_code = '00' AND json_type(try_cast(payload AS JSON)) = 'OBJECT',
        len(json_extract(try_cast(payload AS JSON), '$.data[*].Arrive[*]')), NULL) AS listed
    FROM raw_arrivals
    WHERE resource_kind = 'arrives')
SELECT to_timestamp(floor(epoch(ingested_at) / 60) * 60) AS round_start, count(*) AS calls,
    count(DISTINCT resource_key) AS stops, count(*) FILTER (api_code = '00') AS ok_calls,
    count(*) FILTER (api_code <> '00') AS refused_calls,
    count(*) FILTER (api_code IS NULL) AS transport_failures,
    coalesce(sum(listed), 0)::BIGINT AS arrivals, count(*) FILTER (listed = 0) AS empty_polls
FROM calls
GROUP BY round_start
