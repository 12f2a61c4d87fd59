WITH album_pages AS (
    SELECT *, try_cast(body AS JSON) AS doc FROM album_responses WHERE error IS NULL AND json_type(doc) = 'OBJECT'
), items AS (
    SELECT response_id, run_at, requested_artist_id, item_position,
           item->>'id' AS id, item->>'name' AS name, (item->>'total_tracks')::INTEGER AS total_tracks,
           item->>'release_date' AS raw_date, item->>'album_group' AS album_group, item->>'$.markets[*]' AS markets,
           [credit->>'id' FOR credit IN coalesce(item->'$.artists[*]', [])] AS artist_ids
    FROM (
        SELECT *, unnest(doc->'$.items[*]') AS item, generate_subscripts(doc->'$.items[*]', 1) AS item_position
        FROM album_pages
    )
), dated AS (
    SELECT *,
           regexp_replace(raw_date, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS bare,
           CASE WHEN bare SIMILAR TO '\d{4}' THEN bare || '-01-01'
                WHEN bare SIMILAR TO '\d{4}-\d\d' THEN bare || '-01'
                WHEN bare SIMILAR TO '\d{4}-\d\d-\d\d' THEN bare END AS completed_date,
           if(completed_date >= '0001', try_cast(completed_date AS DATE), NULL) AS release_date
    FROM items
)
SELECT raw_date, completed_date, release_date,
       CASE WHEN raw_date IS NULL THEN 'missing'
            WHEN completed_date IS NULL THEN 'bad_shape'
            WHEN release_date IS NULL THEN 'impossible'
            ELSE CASE len(bare) WHEN 4 THEN 'year' WHEN 7 THEN 'month' ELSE 'day' END END AS outcome,
       count(*) AS item_count
FROM dated
GROUP BY ALL
