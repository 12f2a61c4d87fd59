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
), dated AS (
    SELECT *,
           regexp_replace(raw_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
           CASE WHEN bare SIMILAR TO '\d{4}' THEN bare || '-01-01'
                WHEN bare SIMILAR TO '\d{4}-\d\d' THEN bare || '-01'
                WHEN bare SIMILAR TO '\d{4}-\d\d-\d\d' THEN bare END AS completed_date,
           if(completed_date >= '0001', try_cast(completed_date AS DATE), NULL) AS release_date
    FROM items
), album_rows AS (
    SELECT DISTINCT run_at, id, name, total_tracks, release_date,
           unnest(if(len(artist_ids) > 0, artist_ids, [NULL])) AS artist_id
    FROM dated d SEMI JOIN requested_hits h ON d.run_at = h.run_at AND d.requested_artist_id = h.id
    WHERE album_group = 'album' AND list_contains(markets, 'US')
), accepted_albums AS (
    SELECT * FROM album_rows
    WHERE id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY run_at, id, artist_id) = 1
), albums AS (
    SELECT * EXCLUDE (run_at) FROM (FROM stored_albums UNION ALL BY NAME FROM accepted_albums)
    QUALIFY row_number() OVER (PARTITION BY id, artist_id ORDER BY run_at DESC NULLS LAST) = 1
)
SELECT * FROM albums
