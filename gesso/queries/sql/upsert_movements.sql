-- without: painting_inserts
SELECT movement_id, movement_name, is_new, count(seq) AS new_links
FROM fed_movements LEFT JOIN fed_artists USING (movement_id) GROUP BY ALL
