SELECT check_name, key_id, min(name) AS key_name, count(*) AS occurrences
FROM (
    SELECT 'artist_inserts', seq, NULL FROM artist_inserts
    UNION ALL SELECT 'painting_inserts', seq, NULL FROM painting_inserts
    UNION ALL SELECT kind || '_origins', NULL, entry_name FROM origins
    UNION ALL SELECT 'artist_institutions', seq, trim(unnest(string_split(painting_school, ',')), ' ') FROM artist_feed
    UNION ALL SELECT 'painting_styles', seq, trim(unnest(string_split(style, ',')), ' ') FROM painting_feed
) AS keys(check_name, key_id, name)
GROUP BY check_name, key_id, lower(strip_accents(name))
HAVING count(*) > 1 OR (key_id IS NULL AND min(name) IS NULL)
