WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), hits AS (
    SELECT response_id, run_at, search_term, hit->>'id' AS id, hit->>'name' AS name,
           from_json(hit->'genres', '["VARCHAR"]') AS genre_list,
           (hit->>'$.followers.total')::BIGINT AS followers_total, (hit->>'popularity')::INTEGER AS popularity
    FROM (SELECT *, doc->'$.artists.items[0]' AS hit FROM searches)
    WHERE item_type = 'artist' AND json_array_length(doc, '$.artists.items') > 0
), states AS (
    SELECT *, (name, followers_total, popularity) AS state
    FROM hits
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, run_at ORDER BY response_id DESC) = 1
), versions AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY run_at)
)
SELECT id, run_at AS valid_from, lead(run_at) OVER (PARTITION BY id ORDER BY run_at) AS valid_to,
       name, followers_total, popularity
FROM versions
