WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), hits AS (
    SELECT response_id, run_at, search_term, hit->>'id' AS id, hit->>'name' AS name,
           from_json(hit->'genres', '["VARCHAR"]') AS genre_list,
           (hit->>'$.followers.total')::BIGINT AS followers_total, (hit->>'popularity')::INTEGER AS popularity
    FROM (SELECT *, doc->'$.artists.items[0]' AS hit FROM searches)
    WHERE item_type = 'artist' AND json_array_length(doc, '$.artists.items') > 0
), current_hits AS (
    SELECT * FROM hits WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC) = 1
), newest AS (
    SELECT id, name, unnest(list_distinct(genre_list)) AS genres, followers_total, popularity FROM current_hits
)
SELECT id, genres, if(s.id IS NULL, 'insert', 'update') AS change_type, n.name, n.followers_total, n.popularity,
       s.name AS old_name, s.followers_total AS old_followers_total, s.popularity AS old_popularity
FROM (FROM newest EXCEPT FROM stored_artists) n LEFT JOIN stored_artists s USING (id, genres)
