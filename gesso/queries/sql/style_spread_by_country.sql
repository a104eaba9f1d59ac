SELECT s.style_name AS style, lower(trim(citizenship, ' ')) AS country, count(*) AS paintings,
       count(DISTINCT artist_id) AS artists, count(*) / sum(count(*)) OVER (PARTITION BY s.style_name) AS share,
       country = nullif(lower(origin), '') AS is_origin
FROM painting_styles JOIN styles s USING (style_id) JOIN paintings USING (painting_id) JOIN artists USING (artist_id)
WHERE country <> '' GROUP BY s.style_name, country, origin
