SELECT movement_name AS movement, min(trim(p.movement, ' ')) AS stated_movement, count(*) AS paintings,
       count(DISTINCT artist_id) AS artists
FROM paintings p JOIN artists USING (artist_id) LEFT JOIN movement_names m USING (movement_id)
WHERE trim(p.movement, ' ') <> '' AND lower(strip_accents(trim(p.movement, ' '))) IS DISTINCT FROM trim(m.key, ' ')
GROUP BY movement_name, lower(strip_accents(trim(p.movement, ' ')))
