WITH calls AS (
    SELECT 'search' AS service, run_at, error, body, '/' || item_type || 's/items' AS list_at FROM search_responses
    UNION ALL SELECT 'album', run_at, error, body, '/items' FROM album_responses
    UNION ALL SELECT 'geocode', run_at, error, body, '$' FROM geocode_responses
    UNION ALL SELECT 'weather', run_at, error, body, NULL FROM weather_responses
), graded AS (
    SELECT service, run_at, error, try_cast(body AS JSON) AS doc,
           CASE WHEN error IS NULL AND json_type(doc) = if(service = 'geocode', 'ARRAY', 'OBJECT')
                THEN if(service = 'weather', 1, coalesce(json_array_length(doc, list_at), 0)) END AS held
    FROM calls
)
SELECT service, run_at, count(*) AS responses, count(error) AS failed,
       count(*) FILTER (error IS NULL AND held IS NULL) AS malformed,
       count(*) FILTER (held = 0) AS without_records, count(*) FILTER (held > 0) AS with_records,
       coalesce(sum(held), 0)::BIGINT AS records
FROM graded
GROUP BY ALL
