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
), wanted AS (
    SELECT 'search' AS service, search_term AS request_key FROM search_requests WHERE item_type = 'artist'
    UNION SELECT 'album', id FROM requested_hits
    UNION SELECT 'geocode', city || ', ' || country FROM city_requests
), calls AS (
    SELECT 'search' AS service, search_term AS request_key, response_id, fetched_at, error, body
    FROM search_responses WHERE item_type = 'artist'
    UNION ALL SELECT 'album', requested_artist_id, response_id, fetched_at, error, body FROM album_responses
    UNION ALL SELECT 'geocode', lookup_key, response_id, fetched_at, error, body FROM geocode_responses
), graded AS (
    SELECT *, error IS NULL AND json_type(try_cast(body AS JSON)) = if(service = 'geocode', 'ARRAY', 'OBJECT') AS usable
    FROM calls
)
SELECT service, request_key, count(response_id) AS attempts, arg_max_null(error, response_id) AS last_error,
       max(fetched_at) FILTER (usable) AS last_usable_at
FROM wanted LEFT JOIN graded USING (service, request_key)
WHERE request_key IS NOT NULL
GROUP BY service, request_key
HAVING arg_max_null(usable, response_id) IS NOT TRUE
