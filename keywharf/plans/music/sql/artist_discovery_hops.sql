WITH RECURSIVE starts AS (
    SELECT DISTINCT try_cast(body AS JSON)->>'$.artists.items[0].id' AS artist_id
    FROM search_responses
    WHERE item_type = 'artist' AND error IS NULL AND artist_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS partner FROM stored_albums a JOIN stored_albums b USING (id)
), reached (artist_id, hops, nearest_start_id) USING KEY (artist_id) AS (
    SELECT artist_id, 0, artist_id FROM starts
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_start_id)
    FROM reached JOIN links USING (artist_id)
    WHERE partner NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY partner
)
SELECT artist_id, hops, nearest_start_id
FROM reached FULL JOIN (SELECT DISTINCT artist_id FROM stored_albums) USING (artist_id)
