-- CSV writes null and empty text alike.
SELECT * REPLACE (coalesce(name, '') AS name) FROM stored_albums
