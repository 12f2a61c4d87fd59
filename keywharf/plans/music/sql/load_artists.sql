WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), hits AS (
    SELECT response_id, run_at, search_term, hit->>'id' AS id, hit->>'name' AS name,
           from_json(hit->'genres', '["VARCHAR"]') AS genre_list,
           (hit->>'$.followers.total')::BIGINT AS followers_total, (hit->>'popularity')::INTEGER AS popularity
    FROM (SELECT *, doc->'$.artists.items[0]' AS hit FROM searches)
    WHERE item_type = 'artist' AND json_array_length(doc, '$.artists.items') > 0
), requested_hits AS (
    SELECT * FROM hits WHERE search_term IN (SELECT search_term FROM search_requests WHERE item_type = 'artist')
), artist_rows AS (
    SELECT DISTINCT run_at, id, name, unnest(if(len(genre_list) > 0, genre_list, [NULL])) AS genres,
           followers_total, popularity
    FROM requested_hits
), accepted_artists AS (
    SELECT * FROM artist_rows
    WHERE id IS NOT NULL AND genres IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_at, id, genres) = 1
), artists AS (
    SELECT * EXCLUDE (run_at) FROM (FROM stored_artists UNION ALL BY NAME FROM accepted_artists)
    QUALIFY row_number() OVER (PARTITION BY id, genres ORDER BY run_at DESC NULLS LAST) = 1
)
SELECT * FROM artists
