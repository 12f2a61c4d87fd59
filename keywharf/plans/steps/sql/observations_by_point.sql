WITH geocodes AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM geocode_responses WHERE error IS NULL AND json_type(doc) = 'ARRAY'
), latest_geocodes AS (
    SELECT lookup_key, doc, (doc->>'$[0].lat')::DOUBLE AS lat, (doc->>'$[0].lon')::DOUBLE AS lon
    FROM geocodes
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY response_id DESC) = 1
), city_points AS (
    SELECT lat AS requested_lat, lon AS requested_lon
    FROM latest_geocodes SEMI JOIN city_requests ON lookup_key = city || ', ' || country
)
SELECT * EXCLUDE (body) FROM weather_responses SEMI JOIN city_points USING (requested_lat, requested_lon)
