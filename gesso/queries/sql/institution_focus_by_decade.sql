WITH used AS (
    SELECT institution_name AS institution, year // 10 * 10 AS decade, painting_id, style_id, style_name
    FROM paintings JOIN painting_styles USING (painting_id) JOIN artist_institutions USING (artist_id)
    WHERE year IS NOT NULL
)
SELECT *, lag(top_style) OVER (PARTITION BY institution ORDER BY decade) AS previous_style,
       coalesce(previous_style <> top_style, false) AS changed
FROM (SELECT institution, decade, count(DISTINCT painting_id) AS paintings FROM used GROUP BY ALL)
JOIN (
    SELECT institution, decade, style_name AS top_style, count(*) AS top_paintings
    FROM used GROUP BY institution, decade, style_id, style_name
    QUALIFY row_number() OVER (PARTITION BY institution, decade ORDER BY count(*) DESC, style_id) = 1
) USING (institution, decade)
