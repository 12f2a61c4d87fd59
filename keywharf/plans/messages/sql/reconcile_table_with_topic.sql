WITH messages AS (
    SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM sent_messages
), in_topic AS (
    SELECT doc->>'id' AS id, doc->>'name' AS name, doc->>'genres' AS genres,
           (doc->>'followers_total')::BIGINT AS followers_total, (doc->>'popularity')::INTEGER AS popularity,
           message_id
    FROM messages
    WHERE topic = 'music_data' AND error IS NULL AND json_type(doc) = 'OBJECT' AND id IS NOT NULL AND genres IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, genres ORDER BY message_id DESC) = 1
), compared AS (
    SELECT id, genres, message_id,
           CASE WHEN m.id IS NULL THEN 'not_in_topic' WHEN t.id IS NULL THEN 'not_in_table' END AS absence,
           list_filter([
               if(t.name IS DISTINCT FROM m.name, 'name', NULL),
               if(t.followers_total IS DISTINCT FROM m.followers_total, 'followers_total', NULL),
               if(t.popularity IS DISTINCT FROM m.popularity, 'popularity', NULL)
           ], lambda changed: changed IS NOT NULL) AS differing
    FROM stored_artists t FULL JOIN in_topic m USING (id, genres)
)
SELECT id, genres, coalesce(absence, 'different') AS status,
       if(absence IS NULL, differing, []) AS changed_columns, message_id
FROM compared
WHERE absence IS NOT NULL OR len(differing) > 0
