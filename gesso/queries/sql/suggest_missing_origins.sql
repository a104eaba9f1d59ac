WITH electors(kind, id, artist_id) AS (
    SELECT 'movement', movement_id, artist_id FROM artists
    UNION SELECT 'institution', institution_id, artist_id FROM artist_institutions
    UNION SELECT 'style', style_id, artist_id FROM painting_styles JOIN paintings USING (painting_id)
),
tally AS (
    SELECT kind, id, lower(trim(citizenship, ' ')) AS country, count(*) AS ballots
    FROM electors JOIN artists USING (artist_id) WHERE country <> '' GROUP BY ALL
)
SELECT kind, name AS entry_name, first(country ORDER BY ballots DESC, country) AS suggested_country,
       coalesce(max(ballots), 0) AS votes, coalesce(sum(ballots), 0)::BIGINT AS voters
FROM entries LEFT JOIN tally USING (kind, id)
WHERE origin IS NULL OR lower(origin) IN ('', 'unknown') GROUP BY kind, name
