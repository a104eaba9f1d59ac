-- without: artist_inserts
SELECT * EXCLUDE (is_new) FROM fed_analytics WHERE is_new
