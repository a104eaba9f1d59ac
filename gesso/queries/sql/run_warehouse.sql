SELECT 'styles_per_institution' AS mart, institution AS subject, style, count(*) AS amount
FROM fed_analytics WHERE institution IS NOT NULL AND style IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'styles_per_movement', movement, style, count(*)
FROM fed_analytics WHERE lower(strip_accents(movement)) <> lower(strip_accents(style)) GROUP BY ALL
UNION ALL
SELECT 'paintings_per_artist', artist, NULL, count(DISTINCT painting_id)
FROM fed_analytics WHERE artist IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'paintings_per_movement', movement, NULL, count(DISTINCT painting_id)
FROM fed_analytics WHERE movement IS NOT NULL GROUP BY ALL
