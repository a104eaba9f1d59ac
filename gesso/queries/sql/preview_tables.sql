WITH shown(table_name, first_id, second_id, label) AS (
    SELECT 'artists', artist_id, NULL::BIGINT, artist_name FROM fed_artists
    UNION ALL SELECT 'paintings', painting_id, NULL, artist_name FROM fed_paintings
    UNION ALL SELECT 'movements', movement_id, NULL, movement_name FROM fed_movements
    UNION ALL SELECT 'styles', style_id, NULL, style_name FROM fed_styles
    UNION ALL SELECT 'institutions', institution_id, NULL, institution_name FROM fed_institutions
    UNION ALL SELECT 'painting_styles', painting_id, style_id, NULL FROM fed_painting_styles
    UNION ALL SELECT 'artist_institutions', artist_id, institution_id, NULL FROM fed_artist_institutions
)
SELECT *, 'first' AS side, row_number() OVER (PARTITION BY table_name ORDER BY first_id, second_id) AS row_no
FROM shown QUALIFY row_no <= 100
UNION ALL
SELECT *, 'newest', row_number() OVER (PARTITION BY table_name ORDER BY first_id DESC, second_id DESC) AS row_no
FROM shown QUALIFY row_no <= 5
