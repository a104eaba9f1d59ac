WITH mentions(check_name, parent, id, name) AS (
    SELECT 'painting_artist', 'artist', painting_id, artist_name FROM painting_rows
    UNION ALL SELECT 'insert_artist', 'artist', seq, artist_name FROM painting_feed
    UNION ALL SELECT 'insert_movement', 'movement', seq, movement FROM artist_feed
    UNION ALL SELECT 'insert_style', 'style', seq, trim(unnest(string_split(style, ',')), ' ') FROM painting_feed
    UNION ALL SELECT 'insert_institution', 'institution', seq, trim(unnest(string_split(painting_school, ',')), ' ')
              FROM artist_feed
),
parents AS (SELECT kind, key FROM entries UNION ALL SELECT 'artist', key FROM artists)
SELECT check_name, min(name) AS missing_name, count(DISTINCT id) AS referring_rows
FROM mentions ANTI JOIN parents ON kind = parent AND key = lower(strip_accents(name))
WHERE name IS NOT NULL GROUP BY check_name, lower(strip_accents(name))
