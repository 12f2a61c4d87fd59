WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), hits AS (
    SELECT response_id, run_at, search_term, hit->>'id' AS id, hit->>'name' AS name,
           from_json(hit->'genres', '["VARCHAR"]') AS genre_list,
           (hit->>'$.followers.total')::BIGINT AS followers_total, (hit->>'popularity')::INTEGER AS popularity
    FROM (SELECT *, doc->'$.artists.items[0]' AS hit FROM searches)
    WHERE item_type = 'artist' AND json_array_length(doc, '$.artists.items') > 0
)
SELECT response_id, search_term, run_at,
       lag(id) OVER by_response AS old_id, lag(name) OVER by_response AS old_name, id AS new_id, name AS new_name
FROM hits
WHERE search_term IS NOT NULL AND id IS NOT NULL
WINDOW by_response AS (PARTITION BY search_term ORDER BY response_id)
QUALIFY old_id <> new_id
