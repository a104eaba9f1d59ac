WITH RECURSIVE named AS (SELECT artist_id, birth_year, clean FROM artists JOIN clean_names USING (key)),
ties AS (
    SELECT a.artist_id AS from_id, b.artist_id AS to_id
    FROM named a JOIN near_names USING (clean) JOIN named b ON b.clean = near
    WHERE coalesce(a.birth_year = b.birth_year, true)
),
reach(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM artists
    UNION SELECT artist_id, to_id FROM reach JOIN ties ON from_id = other_id
)
SELECT artist_id, min(other_id) AS identity_id, count(*) AS members FROM reach GROUP BY ALL
