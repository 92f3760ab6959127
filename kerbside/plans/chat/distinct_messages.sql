-- Each message once, with its folded text.
SELECT DISTINCT *, trim(strip_accents(upper(message_text)), $blanks) AS folded_text
FROM chat_messages
