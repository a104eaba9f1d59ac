SELECT 'artists' AS table_name, count(*) AS row_count, count(movement_id) AS linked_rows,
       NULL::BIGINT AS dated_rows, NULL::BIGINT AS located_rows
FROM artists
UNION ALL SELECT 'paintings', count(*), count(artist_id), NULL, NULL FROM paintings
UNION ALL SELECT 'movements', count(*), NULL, count(period_start), count(origin) FROM movements
UNION ALL SELECT 'styles', count(*), NULL, count(first_date), count(origin) FROM styles
UNION ALL SELECT 'institutions', count(*), NULL, NULL, count(origin) FROM institutions
UNION ALL SELECT 'painting_styles', count(*), NULL, NULL, NULL FROM painting_styles
UNION ALL SELECT 'artist_institutions', count(*), NULL, NULL, NULL FROM artist_institutions
