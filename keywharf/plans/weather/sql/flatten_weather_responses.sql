WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id, doc->>'name' AS name, doc->>'$.sys.country' AS sys_country,
       (doc->>'$.coord.lon')::DOUBLE AS coord_lon, (doc->>'$.coord.lat')::DOUBLE AS coord_lat,
       (doc->>'dt')::BIGINT AS dt,
       from_json(doc->'weather', '[{"main": "VARCHAR", "description": "VARCHAR"}]') AS weather,
       (doc->>'$.main.temp')::DOUBLE AS main_temp, (doc->>'$.main.feels_like')::DOUBLE AS main_feels_like,
       (doc->>'$.main.temp_min')::DOUBLE AS main_temp_min, (doc->>'$.main.temp_max')::DOUBLE AS main_temp_max,
       (doc->>'$.main.humidity')::INTEGER AS main_humidity,
       (doc->>'$.wind.speed')::DOUBLE AS wind_speed, (doc->>'$.wind.deg')::INTEGER AS wind_deg
FROM observations
