WITH profiles AS (
    SELECT id AS artist_id, list(genres ORDER BY genres) AS genre_list,
           first(name ORDER BY followers_total DESC NULLS LAST, genres) AS name, max(followers_total) AS followers
    FROM stored_artists
    GROUP BY id
), credited AS (
    SELECT artist_id, count(*) AS album_count, sum(total_tracks)::BIGINT AS track_sum,
           min(release_date) AS first_release, max(release_date) AS last_release
    FROM stored_albums
    GROUP BY artist_id
)
SELECT artist_id, genre_list IS NOT NULL AS is_stored, name, followers AS followers_total,
       coalesce(genre_list, []) AS genre_list, coalesce(album_count, 0) AS album_count,
       track_sum, first_release, last_release
FROM profiles FULL JOIN credited USING (artist_id)
