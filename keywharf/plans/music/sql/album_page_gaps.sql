WITH album_pages AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM album_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), spans AS (
    SELECT run_at, requested_artist_id, (doc->>'total')::BIGINT AS total,
           coalesce((doc->>'offset')::BIGINT, 0) AS start,
           range(start, start + coalesce(json_array_length(doc, '$.items'), 0)::BIGINT) AS positions
    FROM album_pages
    WHERE requested_artist_id IS NOT NULL
), lists AS (
    SELECT run_at, requested_artist_id, max(total) AS announced, list_distinct(flatten(list(positions))) AS covered
    FROM spans
    GROUP BY ALL
)
SELECT run_at, requested_artist_id, announced,
       len([p FOR p IN covered IF p >= 0 AND p < announced]) AS landed,
       list_min([p FOR p IN range(len(covered) + 1) IF NOT list_contains(covered, p)]) AS resume_offset
FROM lists
WHERE landed < announced
