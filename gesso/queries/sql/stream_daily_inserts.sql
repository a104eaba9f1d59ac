SELECT timezone('UTC', entered_at)::DATE AS entered_on, count(*) AS paintings,
       count(*) FILTER (coalesce(p.artist_name, '') = '') AS nameless,
       count(*) FILTER (p.artist_name <> '' AND artist_id IS NULL) AS unknown_artist,
       count(*) FILTER (written_year IS NULL) AS undated
FROM painting_feed p LEFT JOIN artists USING (key) WHERE entered_at IS NOT NULL GROUP BY ALL
