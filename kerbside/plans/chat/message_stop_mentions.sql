-- The stop names that each message contains.
SELECT message_id, name_key, stop_id, stop_count
FROM distinct_messages JOIN folded_stop_names ON contains(folded_text, name_key)
WHERE name_key NOT IN ('PARA', 'DONA', 'SANTA')
