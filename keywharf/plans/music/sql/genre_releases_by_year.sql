WITH credits AS (
    SELECT id AS album_id, artist_id, year(release_date)::INTEGER AS release_year,
           min(year(release_date)) OVER (PARTITION BY artist_id) AS debut_year
    FROM stored_albums
    WHERE release_date IS NOT NULL
)
SELECT genres, release_year, count(DISTINCT album_id) AS album_count, count(DISTINCT artist_id) AS artist_count,
       count(DISTINCT artist_id) FILTER (release_year = debut_year) AS debut_artists
FROM credits JOIN stored_artists ON id = artist_id
GROUP BY ALL
