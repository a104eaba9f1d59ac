WITH used AS (
    SELECT DISTINCT movement_name AS movement, artist_id, lower(trim(item, ' ')) AS nationality
    FROM artists JOIN movement_names USING (movement_id), unnest(string_split(nationality, ',')) AS items(item)
    WHERE trim(item, ' ') <> ''
)
SELECT movement, nationality, artists, artists / total AS share,
       rank() OVER (PARTITION BY movement ORDER BY artists DESC) AS place
FROM (SELECT movement, nationality, count(*) AS artists FROM used GROUP BY ALL)
JOIN (SELECT movement, count(DISTINCT artist_id) AS total FROM used GROUP BY ALL) USING (movement)
