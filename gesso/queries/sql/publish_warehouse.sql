WITH flat AS (
    SELECT 'built' AS moment, * FROM analytics
    UNION ALL SELECT 'inserted', * EXCLUDE (is_new) FROM fed_analytics
    UNION ALL SELECT 'rebuilt', * FROM rebuilt_analytics
),
works AS (SELECT DISTINCT moment, painting_id, artist, movement FROM flat),
counted(object_name, key, moment) AS (
    SELECT 'grouped_paintings', [painting_id::TEXT], moment FROM works
    UNION ALL SELECT 'styles_per_institution', [institution, style], moment FROM flat
              WHERE institution IS NOT NULL AND style IS NOT NULL
    UNION ALL SELECT unnest(['styles_per_movement', 'movements_per_style', 'movement_style_pairs']), [movement, style], moment
              FROM flat WHERE lower(strip_accents(movement)) <> lower(strip_accents(style))
    UNION ALL SELECT 'paintings_per_artist', [artist], moment FROM works WHERE artist IS NOT NULL
    UNION ALL SELECT 'paintings_per_movement', [movement], moment FROM works WHERE movement IS NOT NULL
)
SELECT object_name, 'view' AS kind,
       count(DISTINCT key) FILTER (moment = 'built') AS rows_built,
       count(DISTINCT key) FILTER (moment = 'inserted') AS rows_inserted,
       count(DISTINCT key) FILTER (moment = 'rebuilt') AS rows_rebuilt,
       if(object_name = 'grouped_paintings', NULL, count(key) FILTER (moment = 'built')) AS amount_built,
       if(object_name = 'grouped_paintings', NULL, count(key) FILTER (moment = 'inserted')) AS amount_inserted,
       if(object_name = 'grouped_paintings', NULL, count(key) FILTER (moment = 'rebuilt')) AS amount_rebuilt
FROM unnest([
    'grouped_paintings', 'styles_per_institution', 'styles_per_movement', 'movements_per_style',
    'movement_style_pairs', 'paintings_per_artist', 'paintings_per_movement'
]) AS views(object_name)
LEFT JOIN counted USING (object_name) GROUP BY object_name
UNION ALL
SELECT name, 'table', built, inserted, rebuilt, NULL, NULL, NULL
FROM (VALUES
    ('artists', (SELECT count(*) FROM artists), (SELECT count(*) FROM fed_artists),
     (SELECT count(*) FROM rebuilt_artists)),
    ('paintings', (SELECT count(*) FROM paintings), (SELECT count(*) FROM fed_paintings),
     (SELECT count(*) FROM rebuilt_paintings)),
    ('movements', (SELECT count(*) FROM movements), (SELECT count(*) FROM fed_movements),
     (SELECT count(movement_key) FROM rebuilt_movements)),
    ('styles', (SELECT count(*) FROM styles), (SELECT count(*) FROM fed_styles), (SELECT count(*) FROM rebuilt_styles)),
    ('institutions', (SELECT count(*) FROM institutions), (SELECT count(*) FROM fed_institutions),
     (SELECT count(*) FROM rebuilt_schools)),
    ('painting_styles', (SELECT count(*) FROM painting_styles), (SELECT count(*) FROM fed_painting_styles),
     (SELECT count(*) FROM rebuilt_style_links)),
    ('artist_institutions', (SELECT count(*) FROM artist_institutions), (SELECT count(*) FROM fed_artist_institutions),
     (SELECT count(*) FROM rebuilt_school_links)),
    ('analytics', (SELECT count(*) FROM analytics), (SELECT count(*) FROM fed_analytics),
     (SELECT count(*) FROM rebuilt_analytics))
) AS stored(name, built, inserted, rebuilt)
