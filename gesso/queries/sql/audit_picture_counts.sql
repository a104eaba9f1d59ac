SELECT artist_id, a.artist_name AS artist, picture_count AS claimed, count(painting_id) AS found
FROM artists a LEFT JOIN (FROM paintings WHERE source = 'gallery') USING (artist_id)
GROUP BY ALL HAVING claimed <> found
