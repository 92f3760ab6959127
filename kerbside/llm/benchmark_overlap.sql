-- The words of each document that lie in a window of a benchmark item, by joining all windows.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i + 1:i + width], ' ')
        FOR i IN range(len(words) - width + 1)]) AS run
    FROM item_words),
doc_windows AS (
    SELECT doc_id, width, start,
        string_agg(word, ' ') OVER (PARTITION BY doc_id, width ORDER BY start
            ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS run
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) - 1 AS start
        FROM doc_words), (SELECT DISTINCT width FROM item_words)
    QUALIFY start + width <= n_words),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
        FROM doc_windows JOIN item_windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
