SELECT source, min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS copies, artist_name
FROM painting_rows
GROUP BY source, artist_name, style, genre, movement, tags, nationality, painting_school, date_year, influenced_by,
         influenced_on, pupils, locations, teachers, friends_and_coworkers
HAVING count(*) > 1
