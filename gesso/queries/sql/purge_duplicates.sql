WITH RECURSIVE named AS (SELECT artist_id, birth_year, clean FROM artists JOIN clean_names USING (key)),
ties AS (
    SELECT a.artist_id AS from_id, b.artist_id AS to_id
    FROM named a JOIN near_names USING (clean) JOIN named b ON b.clean = near
    WHERE coalesce(a.birth_year = b.birth_year, true)
),
reach(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM artists
    UNION SELECT artist_id, to_id FROM reach JOIN ties ON from_id = other_id
),
identities AS (SELECT artist_id, min(other_id) AS identity_id FROM reach GROUP BY ALL),
kept AS (
    FROM paintings
    QUALIFY painting_id = min(painting_id) OVER (
        PARTITION BY source, artist_name, style, genre, movement, tags, nationality, painting_school, date_year,
                     influenced_by, influenced_on, pupils, locations, teachers, friends_and_coworkers)
),
schools AS (SELECT DISTINCT identity_id, institution_id FROM artist_institutions JOIN identities USING (artist_id))
SELECT painting_id, p.date_year AS year, a.artist_name AS artist, a.gender, a.birth_year, a.nationality,
       a.citizenship, m.movement_name AS movement, m.period_start AS earliest_year_of_movement,
       m.origin AS movement_origin, i.institution_name AS institution, i.origin AS institution_location,
       s.style_name AS style, s.first_date AS earliest_year_of_style, s.origin AS style_origin, p.tags AS tags_of_painting
FROM kept p
LEFT JOIN painting_styles USING (painting_id) LEFT JOIN styles s USING (style_id)
LEFT JOIN identities USING (artist_id)
LEFT JOIN schools USING (identity_id) LEFT JOIN institutions i USING (institution_id)
LEFT JOIN artists a ON a.artist_id = identity_id LEFT JOIN movements m USING (movement_id)
