-- The warehouse after the insert feeds. `new_` tables hold what the feeds added, `fed_` tables all rows.
new_artists AS (
    SELECT (SELECT coalesce(max(artist_id), 0) FROM artists) + row_number() OVER (ORDER BY seq, inferred)
               AS artist_id, *
    FROM (
        SELECT false AS inferred, * FROM artist_feed
        UNION ALL BY NAME
        SELECT true AS inferred, seq, key, artist_name, nationality, movement, painting_school,
               style AS styles, year AS first_year, year AS last_year
        FROM painting_feed p
        WHERE key IS NOT NULL
          AND NOT EXISTS (FROM artists a WHERE a.key = p.key)
          AND NOT EXISTS (FROM artist_feed a WHERE a.key = p.key AND a.seq <= p.seq)
          AND seq IN (SELECT min(seq) FROM painting_feed GROUP BY key)
    )
),
fed_movements AS (
    SELECT *, false AS is_new FROM movements
    UNION ALL BY NAME
    SELECT (SELECT count(*) FROM movements) + row_number() OVER (ORDER BY min(artist_id)) AS movement_id,
           arg_min(movement, artist_id) AS movement_name, key, true AS is_new
    FROM (SELECT artist_id, movement, lower(strip_accents(movement)) AS key FROM new_artists)
    ANTI JOIN movements USING (key) WHERE key IS NOT NULL GROUP BY key
),
fed_artists AS (
    FROM artists
    UNION ALL BY NAME
    SELECT a.*, movement_id
    FROM new_artists a LEFT JOIN fed_movements m ON m.key = lower(strip_accents(a.movement))
),
new_school_items AS (
    SELECT artist_id, position, trim(item, ' ') AS name, lower(strip_accents(name)) AS key
    FROM new_artists, unnest(string_split(painting_school, ',')) WITH ORDINALITY AS items(item, position)
),
fed_institutions AS (
    SELECT *, false AS is_new FROM institutions
    UNION ALL BY NAME
    SELECT (SELECT count(*) FROM institutions) + row_number() OVER (ORDER BY min((artist_id, position)))
               AS institution_id,
           first(name ORDER BY artist_id, position) AS institution_name, key, true AS is_new
    FROM new_school_items ANTI JOIN institutions USING (key) GROUP BY key
),
new_artist_institutions AS (
    SELECT artist_id, institution_id, institution_name, min(position) AS position
    FROM new_school_items JOIN fed_institutions USING (key) GROUP BY ALL
),
fed_artist_institutions AS (FROM artist_institutions UNION ALL BY NAME FROM new_artist_institutions),
new_paintings AS (
    FROM painting_feed LEFT JOIN (SELECT key, min(artist_id) AS artist_id FROM fed_artists GROUP BY key) USING (key)
),
fed_paintings AS (FROM paintings UNION ALL BY NAME FROM new_paintings),
new_style_items AS (
    SELECT painting_id, position, trim(item, ' ') AS name, lower(strip_accents(name)) AS key
    FROM painting_feed, unnest(string_split(style, ',')) WITH ORDINALITY AS items(item, position)
),
fed_styles AS (
    SELECT *, false AS is_new FROM styles
    UNION ALL BY NAME
    SELECT (SELECT count(*) FROM styles) + row_number() OVER (ORDER BY min((painting_id, position))) AS style_id,
           first(name ORDER BY painting_id, position) AS style_name, key, true AS is_new
    FROM new_style_items ANTI JOIN styles USING (key) GROUP BY key
),
new_painting_styles AS (
    SELECT DISTINCT painting_id, style_id FROM new_style_items JOIN fed_styles USING (key)
),
fed_painting_styles AS (FROM painting_styles UNION ALL BY NAME FROM new_painting_styles),
fed_analytics AS (
    SELECT *, false AS is_new FROM analytics
    UNION ALL
    SELECT painting_id, p.date_year, a.artist_name, a.gender, a.birth_year, a.nationality, a.citizenship,
           m.movement_name, m.period_start, m.origin, i.institution_name, i.origin, s.style_name, s.first_date,
           s.origin, p.tags, true
    FROM new_paintings p
    LEFT JOIN new_painting_styles USING (painting_id) LEFT JOIN fed_styles s USING (style_id)
    LEFT JOIN fed_artists a USING (artist_id) LEFT JOIN fed_movements m USING (movement_id)
    LEFT JOIN fed_artist_institutions USING (artist_id) LEFT JOIN fed_institutions i USING (institution_id)
)
