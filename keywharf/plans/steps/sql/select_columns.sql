WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id, doc->>'$.sys.country' AS sys_country,
       (doc->>'$.coord.lon')::DOUBLE AS coord_lon, (doc->>'$.coord.lat')::DOUBLE AS coord_lat,
       (doc->>'dt')::BIGINT AS dt, (doc->>'$.main.temp')::DOUBLE AS main_temp
FROM observations
