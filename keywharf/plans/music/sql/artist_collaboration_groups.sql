WITH RECURSIVE labels (artist_id, group_id) USING KEY (artist_id) AS (
    SELECT DISTINCT artist_id, artist_id FROM stored_albums
    UNION ALL
    SELECT artist_id, min(offered)
    FROM (SELECT id, min(group_id) AS offered FROM labels JOIN stored_albums USING (artist_id) GROUP BY id)
    JOIN stored_albums USING (id)
    JOIN recurring.labels USING (artist_id)
    WHERE offered < group_id
    GROUP BY artist_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
