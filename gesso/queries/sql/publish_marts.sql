-- without: artist_inserts
WITH pairs AS (FROM fed_analytics WHERE lower(strip_accents(movement)) <> lower(strip_accents(style))),
works AS (SELECT DISTINCT painting_id, artist, movement, is_new FROM fed_analytics),
counted(view_name, key, is_new) AS (
    SELECT 'grouped_paintings', [painting_id::TEXT], is_new FROM works
    UNION ALL SELECT 'styles_per_institution', [institution, style], is_new FROM fed_analytics
              WHERE institution IS NOT NULL AND style IS NOT NULL
    UNION ALL SELECT 'styles_per_movement', [movement, style], is_new FROM pairs
    UNION ALL SELECT 'movements_per_style', [movement, style], is_new FROM pairs
    UNION ALL SELECT 'movement_style_pairs', [movement, style], is_new FROM pairs
    UNION ALL SELECT 'paintings_per_artist', [artist], is_new FROM works WHERE artist IS NOT NULL
    UNION ALL SELECT 'paintings_per_movement', [movement], is_new FROM works WHERE movement IS NOT NULL
)
SELECT view_name, count(DISTINCT key) FILTER (NOT is_new) AS rows_before, count(DISTINCT key) AS rows_after,
       if(view_name = 'grouped_paintings', NULL, count(key) FILTER (NOT is_new)) AS amount_before,
       if(view_name = 'grouped_paintings', NULL, count(key)) AS amount_after
FROM unnest([
    'grouped_paintings', 'styles_per_institution', 'styles_per_movement', 'movements_per_style',
    'movement_style_pairs', 'paintings_per_artist', 'paintings_per_movement'
]) AS views(view_name)
LEFT JOIN counted USING (view_name) GROUP BY view_name
