SELECT list_name, CASE WHEN stopped THEN 'stop_list' WHEN known THEN 'spaces' ELSE 'beyond_limit' END AS reason,
       min(name) AS item, count(*) AS occurrences
FROM (
    SELECT 'style', name, key, key IN ('', 'unknown'), key IN (SELECT key FROM style_names)
    FROM style_items WHERE lower(strip_accents(item)) NOT IN (SELECT key FROM style_names)
    UNION ALL
    SELECT 'painting_school', name, item_key, is_scrap, item_key IN (SELECT key FROM institution_names)
    FROM school_items WHERE lower(strip_accents(item)) NOT IN (SELECT key FROM institution_names)
) AS lost(list_name, name, key, stopped, known)
GROUP BY list_name, reason, key
