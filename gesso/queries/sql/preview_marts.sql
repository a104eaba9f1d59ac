WITH marts(mart, subject, style, amount) AS (
    SELECT 'styles_per_institution', * FROM institution_styles
    UNION ALL SELECT unnest(['styles_per_movement', 'movements_per_style', 'movement_style_pairs']), *
              FROM movement_styles
    UNION ALL SELECT 'paintings_per_artist', artist, NULL, amount FROM artist_amounts
    UNION ALL SELECT 'paintings_per_movement', movement, NULL, count(DISTINCT painting_id)
              FROM analytics WHERE movement IS NOT NULL GROUP BY movement
)
SELECT mart,
       row_number() OVER (
           PARTITION BY mart
           ORDER BY CASE WHEN mart LIKE 'styles_per%' THEN by_subject WHEN mart = 'movements_per_style' THEN by_style END,
                    if(mart = 'paintings_per_movement', amount, -amount), by_style, by_subject
       ) AS row_no,
       subject, style, amount
FROM (
    SELECT *, icu_sort_key(lower(strip_accents(subject)), 'en') AS by_subject,
           icu_sort_key(lower(strip_accents(style)), 'en') AS by_style
    FROM marts
)
QUALIFY row_no <= 20
