-- Each label's latest valid colours.
WITH coloured AS (
    SELECT *,
        nullif(regexp_extract(lower(trim(entry ->> 'color', $blanks)),
            '^#?([0-9a-f]{6})$', 1), '') AS back,
        nullif(regexp_extract(lower(trim(entry ->> 'forecolor', $blanks)),
            '^#?([0-9a-f]{6})$', 1), '') AS fore
    FROM listed_stop_lines
    WHERE line_label IS NOT NULL)
SELECT line_label,
    '#' || coalesce(arg_max(back, (ingested_at, ingest_id, position)), '6b7280') AS bg,
    '#' || coalesce(arg_max(fore, (ingested_at, ingest_id, position)), 'ffffff') AS fg
FROM coloured
GROUP BY line_label
