WITH geocodes AS (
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
), runs AS (
    SELECT run_at, count(response_id) AS increment_rows, count(reason) AS invalid_rows, count(reason) = 0 AS applied
    FROM (SELECT DISTINCT run_at FROM weather_responses) LEFT JOIN checked USING (run_at)
    GROUP BY run_at
), new_keys AS (
    SELECT min(run_at) AS run_at
    FROM checked JOIN runs USING (run_at) ANTI JOIN stored_weather USING (country_code, lon, lat, dt)
    WHERE applied
    GROUP BY country_code, lon, lat, dt
)
SELECT *, if(applied, increment_rows - inserted, 0) AS replaced,
       ((SELECT count(*) FROM stored_weather) + sum(inserted) OVER (ORDER BY run_at))::BIGINT AS table_rows
FROM (SELECT *, (SELECT count(*) FROM new_keys WHERE new_keys.run_at = runs.run_at) AS inserted FROM runs)
