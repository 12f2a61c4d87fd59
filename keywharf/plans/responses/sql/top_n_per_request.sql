WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), listed AS (
    SELECT *, json_extract(json_extract(doc, '/' || item_type || 's'), '$.items[*]') AS hit_list FROM searches
), geocodes AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM geocode_responses WHERE error IS NULL AND json_type(doc) = 'ARRAY'
), kept AS (
    SELECT 'search' AS service, response_id, hit_list[:2] AS best FROM listed
    UNION ALL
    SELECT 'geocode', response_id, (doc->'$[*]')[:5] FROM geocodes
)
SELECT service, response_id, hit_rank::INTEGER AS hit_rank, hit->>'name' AS name,
       if(service = 'search', hit->>'id', NULL) AS id,
       if(service = 'geocode', hit->>'lat', NULL)::DOUBLE AS lat,
       if(service = 'geocode', hit->>'lon', NULL)::DOUBLE AS lon
FROM (SELECT *, unnest(best) AS hit, generate_subscripts(best, 1) AS hit_rank FROM kept)
