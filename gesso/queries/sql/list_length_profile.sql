SELECT list_name, items, count(*) AS cells, max(items) OVER (PARTITION BY list_name) AS max_items,
       items > if(list_name = 'style', 3, 6) AS over_limit
FROM (
    SELECT 'style' AS list_name, len(string_split(style, ','))::INTEGER AS items FROM painting_rows
    UNION ALL SELECT 'painting_school', len(string_split(painting_school, ','))::INTEGER FROM artists
)
WHERE items IS NOT NULL GROUP BY list_name, items
