SELECT min(row_id) AS kept_row_id, arg_min(artist_name, row_id) AS artist_name, count(*) AS occurrences,
       count(DISTINCT artist_name) AS spellings
FROM raw_artists r WHERE r.artist_name IS NOT NULL GROUP BY lower(strip_accents(r.artist_name)) HAVING count(*) > 1
