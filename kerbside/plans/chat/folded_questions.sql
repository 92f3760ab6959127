-- Every question of the chats and of the inbox once, with its folded text.
-- Korean stays composed here, which matches the same words.
SELECT DISTINCT question_key, lang,
    coalesce(trim(nfc_normalize(strip_accents(upper(question_text))), $blanks), '') AS text
FROM (
    SELECT 'chat:' || message_id AS question_key, message_text AS question_text, lang
    FROM chat_messages WHERE speaker = 'user'
    UNION ALL
    SELECT 'inbox:' || question_id, question_text, lang FROM rider_questions)
