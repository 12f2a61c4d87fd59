SELECT * FROM stored_albums QUALIFY row_number() OVER (PARTITION BY id ORDER BY artist_id) = 1
