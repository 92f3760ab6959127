-- Each answer's tags and the text that is left without them.
WITH stripped AS (
    SELECT message_id, coalesce(message_text, '') AS t0,
        '(?im)^\s*[-*]?\s*stop_id\s*[:=]\s*(.+)$' AS p1, regexp_replace(t0, p1, '', 'g') AS t1,
        '(?im)^\s*[-*]?\s*stop_name\s*[:=]\s*(.+)$' AS p2, regexp_replace(t1, p2, '', 'g') AS t2,
        '(?im)^\s*[-*]?\s*line_number\s*[:=]\s*(.+)$' AS p3, regexp_replace(t2, p3, '', 'g') AS t3,
        '(?im)^\s*[-*]?\s*wait_time\s*[:=]\s*(.+)$' AS p4, regexp_replace(t3, p4, '', 'g') AS t4,
        trim(regexp_extract_all(t0, p1, 1)[-1], $blanks) AS stop_id,
        trim(regexp_extract_all(t1, p2, 1)[-1], $blanks) AS stop_name,
        trim(regexp_extract_all(t2, p3, 1)[-1], $blanks) AS line_number,
        trim(regexp_extract_all(t3, p4, 1)[-1], $blanks) AS wait_time
    FROM distinct_answers)
SELECT message_id, stop_id, stop_name, line_number, wait_time,
    trim(regexp_replace(t4, '\n{3,}', E'\n\n', 'g'), $blanks) AS clean_text
FROM stripped
