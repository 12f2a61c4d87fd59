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
), geocodes AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM geocode_responses WHERE error IS NULL AND json_type(doc) = 'ARRAY'
), latest_geocodes AS (
    SELECT lookup_key, doc, (doc->>'$[0].lat')::DOUBLE AS lat, (doc->>'$[0].lon')::DOUBLE AS lon
    FROM geocodes
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY response_id DESC) = 1
), city_points AS (
    SELECT lat AS requested_lat, lon AS requested_lon
    FROM latest_geocodes SEMI JOIN city_requests ON lookup_key = city || ', ' || country
), observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), typed AS (
    SELECT response_id, run_at, doc->>'name' AS city_name,
           rpad(doc->>'$.sys.country', 2, ' ') AS country_code,
           try_cast(doc->>'$.coord.lon' AS DECIMAL(8, 4)) AS lon,
           try_cast(doc->>'$.coord.lat' AS DECIMAL(8, 4)) AS lat,
           make_timestamp((doc->>'dt')::BIGINT * 1000000) AS dt,
           coalesce(list_aggregate(doc->>'$.weather[*].main', 'string_agg', ', '), '') AS weather_desc,
           try_cast(doc->>'$.main.temp' AS DECIMAL(5, 2)) AS temp,
           try_cast(doc->>'$.main.feels_like' AS DECIMAL(5, 2)) AS temp_feels_like,
           try_cast(doc->>'$.main.temp_min' AS DECIMAL(5, 2)) AS temp_min,
           try_cast(doc->>'$.main.temp_max' AS DECIMAL(5, 2)) AS temp_max,
           (doc->>'$.main.humidity')::INTEGER AS humidity,
           try_cast(doc->>'$.wind.speed' AS DECIMAL(4, 2)) AS wind_speed,
           CASE WHEN list_count([lon, lat, temp, temp_feels_like, temp_min, temp_max, wind_speed]) < list_count(doc->>[
                    '$.coord.lon', '$.coord.lat', '$.main.temp', '$.main.feels_like', '$.main.temp_min',
                    '$.main.temp_max', '$.wind.speed'
                ]) THEN 'overflow'
                WHEN len(doc->>'$.sys.country') > 2 THEN 'long_country'
                WHEN country_code IS NULL OR lon IS NULL OR lat IS NULL OR dt IS NULL THEN 'null_key' END AS fault
    FROM observations SEMI JOIN city_points USING (requested_lat, requested_lon)
), checked AS (
    SELECT * EXCLUDE (fault), coalesce(fault, if(count(*) OVER same_key > 1, 'repeated_key', NULL)) AS reason
    FROM typed
    WINDOW same_key AS (PARTITION BY fault, run_at, country_code, lon, lat, dt)
), weather AS (
    SELECT * EXCLUDE (response_id, run_at, reason)
    FROM (FROM stored_weather UNION ALL BY NAME FROM checked WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY country_code, lon, lat, dt ORDER BY run_at DESC NULLS LAST) = 1
), sizes(table_name, rows_before, rows_rejected, rows_changed, rows_after) AS (
    SELECT 'artists', (SELECT count(*) FROM stored_artists),
           (SELECT count(*) FROM artist_rows) - (SELECT count(*) FROM accepted_artists),
           (SELECT count(*) FROM (FROM stored_artists EXCEPT FROM artists)), (SELECT count(*) FROM artists)
    UNION ALL
    SELECT 'albums', (SELECT count(*) FROM stored_albums),
           (SELECT count(*) FROM album_rows) - (SELECT count(*) FROM accepted_albums),
           (SELECT count(*) FROM (FROM stored_albums EXCEPT FROM albums)), (SELECT count(*) FROM albums)
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM stored_weather), (SELECT count(reason) FROM checked),
           (SELECT count(*) FROM (FROM stored_weather EXCEPT FROM weather)), (SELECT count(*) FROM weather)
)
SELECT table_name, rows_before, rows_rejected, rows_after - rows_before AS rows_added, rows_changed, rows_after
FROM sizes
