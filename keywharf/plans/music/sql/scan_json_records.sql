WITH album_pages AS (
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
SELECT response_id, requested_artist_id, item_position::INTEGER AS item_position,
       id, name, total_tracks, raw_date AS release_date, artist_ids, false AS corrupt
FROM items
UNION ALL BY NAME
SELECT response_id, requested_artist_id, 0 AS item_position, true AS corrupt
FROM album_responses ANTI JOIN album_pages USING (response_id)
WHERE error IS NULL
