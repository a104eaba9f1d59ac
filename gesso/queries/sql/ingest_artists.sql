-- without: painting_inserts
SELECT seq, artist_id, artist_name, movement_name AS movement,
       string_agg(institution_name, ', ' ORDER BY position) AS institutions
FROM fed_artists LEFT JOIN fed_movements USING (movement_id) LEFT JOIN new_artist_institutions USING (artist_id)
WHERE seq IS NOT NULL GROUP BY ALL
