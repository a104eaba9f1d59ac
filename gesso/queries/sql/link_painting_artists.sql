SELECT painting_id, artist_id, a.artist_name AS artist, movement_id, movement_name AS movement
FROM paintings LEFT JOIN artists a USING (artist_id) LEFT JOIN movement_names USING (movement_id)
