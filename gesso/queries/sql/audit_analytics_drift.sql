WITH maintained AS (SELECT * EXCLUDE (is_new) FROM fed_analytics)
SELECT painting_id, count(*) FILTER (side = 'stale') AS stale_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'equal') AS equal_rows
FROM (
    SELECT painting_id, 'stale' AS side FROM (FROM maintained EXCEPT FROM rebuilt_analytics)
    UNION ALL SELECT painting_id, 'missing' FROM (FROM rebuilt_analytics EXCEPT FROM maintained)
    UNION ALL SELECT painting_id, 'equal' FROM (FROM maintained INTERSECT FROM rebuilt_analytics)
)
GROUP BY painting_id HAVING stale_rows + missing_rows > 0
