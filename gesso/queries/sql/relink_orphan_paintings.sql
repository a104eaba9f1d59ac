-- without: painting_inserts
SELECT painting_id, a.artist_id, a.seq, a.artist_name AS artist
FROM paintings p JOIN fed_artists a USING (key)
WHERE p.artist_id IS NULL
QUALIFY row_number() OVER (PARTITION BY painting_id ORDER BY a.seq) = 1
