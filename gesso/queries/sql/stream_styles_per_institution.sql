-- without: artist_inserts
SELECT institution, style, count(*) AS amount, count(*) FILTER (is_new) AS added
FROM fed_analytics WHERE institution IS NOT NULL AND style IS NOT NULL GROUP BY ALL
