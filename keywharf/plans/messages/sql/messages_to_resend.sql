WITH messages AS (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM sent_messages
), records AS (
    SELECT *, doc->>'genres' AS genres,
           max(message_id) FILTER (error IS NULL) OVER (PARTITION BY topic, message_key, genres) AS last_delivered
    FROM messages
    WHERE message_key IS NOT NULL AND json_type(doc) = 'OBJECT' AND genres IS NOT NULL
)
SELECT topic, message_key, genres, message_id, error, payload, count(*) OVER record AS failures_in_a_row
FROM records
WHERE last_delivered IS NULL OR message_id > last_delivered
WINDOW record AS (PARTITION BY topic, message_key, genres)
QUALIFY message_id = max(message_id) OVER record
