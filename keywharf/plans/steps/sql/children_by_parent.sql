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
), album_pages AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM album_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), items AS (
    SELECT response_id, run_at, requested_artist_id, item_position,
           item->>'id' AS id, item->>'name' AS name, (item->>'total_tracks')::INTEGER AS total_tracks,
           item->>'release_date' AS raw_date, item->>'album_group' AS album_group, item->>'$.markets[*]' AS markets,
           [credit->>'id' FOR credit IN coalesce(item->'$.artists[*]', [])] AS artist_ids
    FROM (
        SELECT *, unnest(doc->'$.items[*]') AS item, generate_subscripts(doc->'$.items[*]', 1) AS item_position
        FROM album_pages
    )
)
SELECT response_id, run_at, requested_artist_id, id, name
FROM items i SEMI JOIN requested_hits h ON i.run_at = h.run_at AND i.requested_artist_id = h.id
