SELECT movement_id, movement_name, count(*) AS artists
FROM movement_names JOIN artists USING (movement_id) GROUP BY ALL
