WITH pairs AS (
    SELECT a.artist_id AS artist_a, b.artist_id AS artist_b,
           count(*) AS shared_albums, min(least(a.release_date, b.release_date)) AS first_release
    FROM stored_albums a JOIN stored_albums b ON a.id = b.id AND a.artist_id < b.artist_id
    GROUP BY ALL
), styles AS (
    SELECT id, list(genres) AS genre_list FROM stored_artists GROUP BY id
)
SELECT pairs.*, coalesce(len(list_intersect(a.genre_list, b.genre_list)), 0) AS shared_genres
FROM pairs LEFT JOIN styles a ON a.id = artist_a LEFT JOIN styles b ON b.id = artist_b
