WITH RECURSIVE links AS (
    SELECT from_id, to_id, count(*) OVER (PARTITION BY to_id) AS influencers FROM relations WHERE relation = 'influence'
),
everyone AS (SELECT artist_id, count(*) OVER () AS n FROM artists),
scores(step, artist_id, score) AS (
    SELECT 0, artist_id, 1 / n FROM everyone
    UNION ALL
    SELECT step + 1, artist_id, 0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(shared, 0) / n)
    FROM (
        SELECT step, artist_id,
               sum(score) FILTER (artist_id NOT IN (SELECT to_id FROM links)) OVER () AS shared
        FROM scores WHERE step < 20
    )
    JOIN everyone USING (artist_id)
    LEFT JOIN (
        SELECT from_id AS artist_id, sum(score / influencers) AS received
        FROM scores JOIN links ON to_id = scores.artist_id GROUP BY from_id
    ) USING (artist_id)
)
SELECT artist_id, score, count(to_id) AS followers
FROM scores LEFT JOIN links ON from_id = artist_id WHERE step = 20 GROUP BY ALL
