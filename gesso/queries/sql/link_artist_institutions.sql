SELECT * FROM artist_institutions
