SELECT id, count(*) AS versions,
       list_filter([
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [total_tracks]) > 1, 'total_tracks', NULL),
           if(count(DISTINCT [release_date]) > 1, 'release_date', NULL)
       ], lambda differing: differing IS NOT NULL) AS differing_columns
FROM (SELECT DISTINCT * EXCLUDE (artist_id) FROM stored_albums)
GROUP BY id
HAVING versions > 1
