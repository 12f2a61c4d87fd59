WITH geocodes AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM geocode_responses WHERE error IS NULL AND json_type(doc) = 'ARRAY'
), latest_geocodes AS (
    SELECT lookup_key, doc, (doc->>'$[0].lat')::DOUBLE AS lat, (doc->>'$[0].lon')::DOUBLE AS lon
    FROM geocodes
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY response_id DESC) = 1
)
SELECT city, country, lookup_key, coalesce(json_array_length(doc) > 0, false) AS matched,
       doc->>'$[0].name' AS name, doc->>'$[0].country' AS found_country, doc->>'$[0].state' AS state, lat, lon
FROM (SELECT DISTINCT city, country, city || ', ' || country AS lookup_key FROM city_requests)
LEFT JOIN latest_geocodes USING (lookup_key)
