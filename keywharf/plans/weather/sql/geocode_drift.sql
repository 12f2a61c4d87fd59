WITH geocodes AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM geocode_responses WHERE error IS NULL AND json_type(doc) = 'ARRAY'
), points AS (
    SELECT response_id, lookup_key, run_at, (doc->>'$[0].lat')::DOUBLE AS lat, (doc->>'$[0].lon')::DOUBLE AS lon
    FROM geocodes
    WHERE lookup_key IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), moves AS (
    SELECT response_id, lookup_key, run_at,
           lag(lat) OVER by_response AS old_lat, lag(lon) OVER by_response AS old_lon, lat AS new_lat, lon AS new_lon
    FROM points
    WINDOW by_response AS (PARTITION BY lookup_key ORDER BY response_id)
    QUALIFY old_lat <> new_lat OR old_lon <> new_lon
)
SELECT *,
       2 * 6371 * asin(sqrt(
           sin(radians(new_lat - old_lat) / 2) ** 2
           + cos(radians(old_lat)) * cos(radians(new_lat)) * sin(radians(new_lon - old_lon) / 2) ** 2
       )) AS moved_km
FROM moves
