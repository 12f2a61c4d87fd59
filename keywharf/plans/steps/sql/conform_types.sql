WITH observations AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM weather_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
)
SELECT response_id,
       rpad(doc->>'$.sys.country', greatest(len(doc->>'$.sys.country'), 2)::INTEGER, ' ') AS country_code,
       try_cast(doc->>'$.coord.lon' AS DECIMAL(8, 4)) AS lon,
       try_cast(doc->>'$.coord.lat' AS DECIMAL(8, 4)) AS lat,
       try_cast(doc->>'$.wind.speed' AS DECIMAL(4, 2)) AS wind_speed,
       CASE WHEN list_count([lon, lat, wind_speed]) < list_count(doc->>['$.coord.lon', '$.coord.lat', '$.wind.speed'])
                THEN 'overflow'
            WHEN len(country_code) > 2 THEN 'too_long' END AS fault
FROM observations
