SELECT 'album_data' AS topic, id AS message_key, to_json(stored_albums)::VARCHAR AS payload, *
FROM stored_albums
