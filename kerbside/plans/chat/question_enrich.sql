-- Each question with the missing stop name or stop number added.
WITH asked AS (
    SELECT message_id, message_text AS t, regexp_extract(t, '(?i)parada\s+\d{3,}') AS mention,
        (SELECT arg_min(stop_id, name_key) FROM folded_stop_names
         WHERE contains(folded_text, name_key)) AS named
    FROM distinct_messages
    WHERE speaker = 'user'),
bracketed AS (
    SELECT stop_id AS number, '(' || trim(stop_name, $blanks) || ')' AS tag
    FROM catalog_stops_dim
    WHERE in_scope AND tag <> '()')
SELECT message_id,
    CASE WHEN mention = '' AND named IS NOT NULL THEN 'id_added'
         WHEN instr(lower(t), lower(tag)) = 0 THEN 'name_added' ELSE 'unchanged' END AS action,
    CASE action WHEN 'id_added' THEN named WHEN 'name_added' THEN number END AS stop_id,
    CASE action WHEN 'id_added' THEN t || ' (parada ' || named || ')'
         WHEN 'name_added' THEN t[:instr(t, mention) + length(mention) - 1] || ' ' || tag
             || t[instr(t, mention) + length(mention):]
         ELSE t END AS enriched_text
FROM asked LEFT JOIN bracketed ON number = try_cast(regexp_extract(mention, '\d+') AS BIGINT)
