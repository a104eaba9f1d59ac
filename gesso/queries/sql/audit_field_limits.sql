WITH short_texts AS (
    SELECT 'raw_artists' AS table_name, row_id, column_name, cell FROM raw_artists
    UNPIVOT (cell FOR column_name IN (
        artist_name, nationality, citizenship, gender, movement, birth_place, death_place, contemporary,
        occupation_type))
    UNION ALL SELECT 'gallery_paintings', row_id, column_name, cell FROM gallery_paintings
    UNPIVOT (cell FOR column_name IN (artist_name, style, genre, movement))
    UNION ALL SELECT 'archive_paintings', row_id, column_name, cell FROM archive_paintings
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT table_name, row_id, column_name, 'too_long' AS problem, length(cell)::INTEGER AS chars
FROM short_texts WHERE length(cell) > 255
UNION ALL
SELECT 'raw_artists', row_id, column_name, 'not_a_number', length(cell)::INTEGER FROM raw_artists
UNPIVOT (cell FOR column_name IN (birth_year, death_year, first_year, last_year, picture_count))
WHERE NOT regexp_full_match(cell, ' *([+-]?[0-9]+(\.[0-9]+)?)? *')
