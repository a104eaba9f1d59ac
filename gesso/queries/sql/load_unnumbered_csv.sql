SELECT row_number() OVER (PARTITION BY source ORDER BY row_id) AS record_no, * EXCLUDE (row_id)
FROM (
    SELECT 'raw_artists' AS source, * FROM raw_artists
    UNION ALL BY NAME SELECT 'gallery_paintings' AS source, * FROM gallery_paintings
    UNION ALL BY NAME SELECT 'archive_paintings' AS source,
                             * RENAME (author_name AS artist_name, art_movement AS movement, tag AS tags)
                      FROM archive_paintings
    UNION ALL BY NAME SELECT 'style_origins' AS source, * RENAME (style_name AS entry_name) FROM style_origins
    UNION ALL BY NAME SELECT 'movement_origins' AS source, * RENAME (movement_name AS entry_name) FROM movement_origins
    UNION ALL BY NAME SELECT 'institution_origins' AS source, * RENAME (institution_name AS entry_name)
                      FROM institution_origins
)
