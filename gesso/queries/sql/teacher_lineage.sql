WITH RECURSIVE lessons AS (SELECT from_id, to_id FROM relations WHERE relation = 'teaching'),
lineage(artist_id, founder_id, generation) USING KEY (artist_id) AS (
    SELECT DISTINCT from_id, from_id, 0 FROM lessons WHERE from_id NOT IN (SELECT to_id FROM lessons)
    UNION ALL
    SELECT to_id, min(founder_id), min(generation) + 1 FROM lineage JOIN lessons ON from_id = artist_id
    WHERE to_id NOT IN (SELECT artist_id FROM recurring.lineage) GROUP BY to_id
)
SELECT artist_id, founder_id, generation, count(to_id) AS direct_pupils
FROM (SELECT from_id AS artist_id FROM lessons UNION SELECT to_id FROM lessons)
LEFT JOIN lineage USING (artist_id) LEFT JOIN lessons ON from_id = artist_id GROUP BY ALL
