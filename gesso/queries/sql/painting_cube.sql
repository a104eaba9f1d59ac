SELECT grouping(movement, gender, century_start)::INTEGER AS rolled_up, movement, gender, century_start,
       count(*) AS paintings, count(DISTINCT artist_id) AS artists
FROM (
    SELECT artist_id, movement_name AS movement, nullif(lower(trim(gender, ' ')), '') AS gender,
           year // 100 * 100 AS century_start
    FROM paintings LEFT JOIN artists USING (artist_id) LEFT JOIN movement_names USING (movement_id)
)
GROUP BY CUBE (movement, gender, century_start) HAVING count(*) > 0
