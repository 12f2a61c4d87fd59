WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), hits AS (
    SELECT response_id, run_at, search_term, hit->>'id' AS id, hit->>'name' AS name,
           from_json(hit->'genres', '["VARCHAR"]') AS genre_list,
           (hit->>'$.followers.total')::BIGINT AS followers_total, (hit->>'popularity')::INTEGER AS popularity
    FROM (SELECT *, doc->'$.artists.items[0]' AS hit FROM searches)
    WHERE item_type = 'artist' AND json_array_length(doc, '$.artists.items') > 0
), artist_rows AS (
    SELECT DISTINCT run_at, id, name, unnest(if(len(genre_list) > 0, genre_list, [NULL])) AS genres,
           followers_total, popularity
    FROM hits
)
SELECT run_at, id, genres, if(id IS NULL OR genres IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM artist_rows
GROUP BY run_at, id, genres
HAVING id IS NULL OR genres IS NULL OR count(*) > 1
