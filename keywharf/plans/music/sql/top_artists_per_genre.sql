SELECT genres, (row_number() OVER ranking)::INTEGER AS artist_rank, id, name, popularity, followers_total
FROM stored_artists
WINDOW ranking AS (PARTITION BY genres ORDER BY popularity DESC NULLS LAST, followers_total DESC NULLS LAST, id)
QUALIFY artist_rank <= 10
