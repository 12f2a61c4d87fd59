WITH searches AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM search_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), listed AS (
    SELECT *, json_extract(json_extract(doc, '/' || item_type || 's'), '$.items[*]') AS hit_list FROM searches
), requests AS (
    SELECT DISTINCT search_term, item_type,
           item_type IN ('album', 'artist', 'playlist', 'track', 'show', 'episode', 'audiobook') AS allowed
    FROM search_requests
), latest AS (
    SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY search_term, item_type ORDER BY response_id DESC) = 1
)
SELECT r.search_term, r.item_type,
       CASE WHEN allowed IS NOT TRUE THEN 'invalid_type'
            WHEN response_id IS NULL THEN 'no_response'
            WHEN coalesce(len(hit_list), 0) = 0 THEN 'no_hit'
            ELSE 'matched' END AS status,
       response_id, hit_list[1]->>'id' AS hit_id, hit_list[1]->>'name' AS hit_name
FROM requests r LEFT JOIN latest l ON allowed AND r.search_term = l.search_term AND r.item_type = l.item_type
