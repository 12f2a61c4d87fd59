SELECT genres, count(*) AS artist_count, count(*) FILTER (genres_of_artist = 1) AS sole_genre_artists,
       sum(followers_total)::BIGINT AS followers_sum, median(followers_total::DOUBLE) AS median_followers,
       avg(popularity) AS mean_popularity
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS genres_of_artist FROM stored_artists)
GROUP BY genres
