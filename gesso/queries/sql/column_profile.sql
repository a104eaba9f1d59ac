WITH cells AS (
    -- The outer join keeps one row of nulls, and so the column names, for a table without rows.
    SELECT 'raw_artists' AS table_name, * FROM (SELECT t.* FROM range(1) LEFT JOIN raw_artists t ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL SELECT 'gallery_paintings', * FROM (SELECT t.* FROM range(1) LEFT JOIN gallery_paintings t ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL SELECT 'archive_paintings', * FROM (SELECT t.* FROM range(1) LEFT JOIN archive_paintings t ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(*) FILTER (lower(value) = 'unknown') AS unknown_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_chars
FROM cells GROUP BY ALL
