-- The analytics table of a bulk build in which both feeds are further rows of the sources.
rebuilt_artists AS (
    SELECT row_number() OVER (ORDER BY seq NULLS FIRST, artist_id) AS artist_no, * EXCLUDE (birth_year),
           nullif(birth_year, 0) AS birth_year, nullif(lower(strip_accents(movement)), '') AS movement_key
    FROM (FROM artists UNION ALL BY NAME FROM artist_feed)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq NULLS FIRST) = 1
),
rebuilt_paintings AS (
    SELECT p.*, artist_no, movement_key
    FROM (FROM painting_rows UNION ALL BY NAME FROM painting_feed) p LEFT JOIN rebuilt_artists USING (key)
),
rebuilt_origins AS (
    SELECT kind, lower(strip_accents(entry_name)) AS key, first(origin_country ORDER BY row_id) AS origin
    FROM origins GROUP BY ALL
),
rebuilt_style_items AS (
    SELECT painting_id, written_year, position, item, lower(strip_accents(item)) AS key
    FROM rebuilt_paintings, unnest(string_split(style, ',')) WITH ORDINALITY AS items(item, position)
),
rebuilt_styles AS (
    FROM (
        SELECT trim(key, ' ') AS key, first(trim(item, ' ') ORDER BY painting_id, position) AS name
        FROM rebuilt_style_items WHERE position <= 3 GROUP BY trim(key, ' ')
    )
    WHERE key NOT IN ('', 'unknown')
),
rebuilt_style_links AS (
    SELECT DISTINCT painting_id, key, name, nullif(min(written_year) OVER (PARTITION BY key), 0) AS first_date
    FROM rebuilt_style_items JOIN rebuilt_styles USING (key)
),
rebuilt_school_items AS (
    SELECT artist_no, position, item, lower(strip_accents(item)) AS key
    FROM rebuilt_artists, unnest(string_split(painting_school, ',')) WITH ORDINALITY AS items(item, position)
),
rebuilt_schools AS (
    FROM (
        SELECT trim(key, ' ') AS key, first(trim(item, ' ') ORDER BY artist_no, position) AS name
        FROM rebuilt_school_items WHERE position <= 6 GROUP BY trim(key, ' ')
    )
    -- The keys of the scraps of citations that are no institutions.
    WHERE key NOT IN ('', 'painting', 'painting.', 's', 'portugal1914', 'p.120', '1882', 'february 25',
                      'no.1314', 'vol. xxvi') AND NOT contains(key, 'daguerreobase')
),
rebuilt_school_links AS (
    SELECT DISTINCT artist_no, key, name FROM rebuilt_school_items JOIN rebuilt_schools USING (key)
),
rebuilt_movements AS (
    FROM (SELECT movement_key, arg_min(movement, artist_no) AS name FROM rebuilt_artists GROUP BY ALL)
    LEFT JOIN (
        SELECT movement_key, nullif(min(written_year), 0) AS period_start FROM rebuilt_paintings GROUP BY ALL
    ) USING (movement_key)
),
rebuilt_analytics AS (
    SELECT painting_id, p.date_year AS year, a.artist_name AS artist, a.gender, a.birth_year, a.nationality,
           a.citizenship, m.name AS movement, m.period_start AS earliest_year_of_movement,
           mo.origin AS movement_origin, i.name AS institution, io.origin AS institution_location,
           s.name AS style, s.first_date AS earliest_year_of_style, so.origin AS style_origin,
           p.tags AS tags_of_painting
    FROM rebuilt_paintings p
    LEFT JOIN rebuilt_movements m USING (movement_key)
    LEFT JOIN rebuilt_style_links s USING (painting_id)
    LEFT JOIN rebuilt_artists a USING (artist_no)
    LEFT JOIN rebuilt_school_links i USING (artist_no)
    LEFT JOIN rebuilt_origins mo ON mo.kind = 'movement' AND mo.key = m.movement_key
    LEFT JOIN rebuilt_origins so ON so.kind = 'style' AND so.key = s.key
    LEFT JOIN rebuilt_origins io ON io.kind = 'institution' AND io.key = i.key
)
