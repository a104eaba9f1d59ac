WITH RECURSIVE friends AS (
    SELECT unnest([from_id, to_id]) AS one, unnest([to_id, from_id]) AS other FROM relations WHERE relation = 'friend'
),
circles(artist_id, circle_id) USING KEY (artist_id) AS (
    SELECT artist_id, artist_id FROM artists
    UNION ALL
    SELECT other, min(c.circle_id)
    FROM circles c JOIN friends ON one = c.artist_id JOIN recurring.circles known ON known.artist_id = other
    WHERE c.circle_id < known.circle_id GROUP BY other
)
SELECT artist_id, circle_id, count(*) OVER circle AS members, count(DISTINCT movement_id) OVER circle AS movements
FROM circles JOIN artists USING (artist_id) WINDOW circle AS (PARTITION BY circle_id)
