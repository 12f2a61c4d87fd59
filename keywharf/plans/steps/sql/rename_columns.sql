WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id, doc->>'name' AS city_name, doc->>'$.sys.country' AS country_code,
       (doc->>'$.coord.lon')::DOUBLE AS lon, (doc->>'$.coord.lat')::DOUBLE AS lat, (doc->>'dt')::BIGINT AS dt,
       (doc->>'$.main.temp')::DOUBLE AS temp, (doc->>'$.main.feels_like')::DOUBLE AS temp_feels_like,
       (doc->>'$.main.temp_min')::DOUBLE AS temp_min, (doc->>'$.main.temp_max')::DOUBLE AS temp_max,
       (doc->>'$.main.humidity')::INTEGER AS humidity,
       (doc->>'$.wind.speed')::DOUBLE AS wind_speed, (doc->>'$.wind.deg')::INTEGER AS wind_deg
FROM observations
