-- without: artist_inserts
SELECT artist_id, seq, artist_name, nationality, movement, painting_school, styles, first_year, last_year
FROM fed_artists WHERE inferred
