SELECT * EXCLUDE (key, movement_id) FROM artists
