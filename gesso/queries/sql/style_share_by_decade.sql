WITH used AS (
    SELECT painting_id, style_name AS style, year // 10 * 10 AS decade
    FROM painting_rows JOIN painting_styles USING (painting_id) WHERE year IS NOT NULL
)
SELECT style, decade, paintings, paintings / total AS share,
       sum(paintings) OVER (PARTITION BY style ORDER BY decade)::BIGINT AS running_paintings
FROM (SELECT style, decade, count(*) AS paintings FROM used GROUP BY ALL)
JOIN (SELECT decade, count(DISTINCT painting_id) AS total FROM used GROUP BY ALL) USING (decade)
