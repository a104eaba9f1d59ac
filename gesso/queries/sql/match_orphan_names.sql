WITH orphans AS (
    SELECT artist_name AS orphan_name, clean, count(*) AS paintings
    FROM paintings JOIN clean_names USING (key) WHERE artist_id IS NULL GROUP BY ALL
),
listed AS (SELECT artist_id, artist_name, clean FROM artists JOIN clean_names USING (key) WHERE clean <> '')
SELECT orphan_name, paintings, artist_id, artist_name AS artist, edits
FROM orphans LEFT JOIN (SELECT clean, near, edits FROM near_names) USING (clean) LEFT JOIN listed ON listed.clean = near
QUALIFY row_number() OVER (PARTITION BY orphan_name ORDER BY edits, artist_id) = 1
