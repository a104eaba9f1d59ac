-- without: painting_inserts
SELECT institution_id, i.institution_name, is_new, count(artist_id) AS new_links
FROM fed_institutions i LEFT JOIN new_artist_institutions USING (institution_id) GROUP BY ALL
