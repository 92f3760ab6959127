-- Each entry of the vote log with its status and, if valid, its vote.
WITH judged AS (
    SELECT *, channel = 'demo' AS demo, try_cast(entry_json AS JSON) AS j,
        list_position(if(demo, ['up', 'down'], ['like', 'dislike']),
            lower(trim(j ->> if(demo, 'feedback', 'feedback_type'), $blanks))) AS vote,
        CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
             WHEN NOT demo AND trim(coalesce(j ->> 'message_id', ''), $blanks) = ''
                THEN 'missing_id'
             WHEN vote IS NULL THEN 'bad_type' ELSE 'ok' END AS status,
        CASE WHEN NOT demo
                THEN try_cast(regexp_extract(j ->> 'timestamp', $integer, 1) AS BIGINT)::HUGEINT
                    * 1000
             WHEN regexp_matches(j ->> 'ts', ':\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\s*$')
                THEN epoch_us(try_cast(j ->> 'ts' AS TIMESTAMPTZ)) END AS micros
    FROM feedback_log)
SELECT entry_id, status, j ->> 'message_id' AS message_id,
    ['like', 'dislike'][vote] AS feedback_type, coalesce(j ->> 'question', '') AS question,
    coalesce(j ->> if(demo, 'answer', 'answer_text'), '') AS answer_text,
    j ->> 'backend' AS backend,
    CASE WHEN micros >= 0 AND micros < 253402300800000000 THEN make_timestamptz(micros::BIGINT)
        ELSE received_at END AS voted_at
FROM judged
WHERE status = 'ok'
UNION ALL BY NAME
SELECT entry_id, status FROM judged WHERE status <> 'ok'
