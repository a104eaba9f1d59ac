WITH per_style AS (
    SELECT artist_id, style_id, style_name, count(*) AS amount, min(year) AS earliest, max(year) AS latest
    FROM paintings JOIN painting_styles USING (painting_id) GROUP BY ALL
)
SELECT artist_id, artist_name AS artist, coalesce(paintings, 0) AS paintings, first_painted, last_painted,
       coalesce(s.styles, 0) AS styles, main_style, early_style, late_style
FROM artists
LEFT JOIN (
    SELECT artist_id, count(*) AS paintings, min(year) AS first_painted, max(year) AS last_painted
    FROM paintings GROUP BY ALL
) USING (artist_id)
LEFT JOIN (
    SELECT artist_id, count(*) AS styles, first(style_name ORDER BY amount DESC, style_id) AS main_style,
           first(style_name ORDER BY earliest, style_id) FILTER (earliest IS NOT NULL) AS early_style,
           first(style_name ORDER BY latest DESC, style_id) FILTER (latest IS NOT NULL) AS late_style
    FROM per_style GROUP BY ALL
) s USING (artist_id)
