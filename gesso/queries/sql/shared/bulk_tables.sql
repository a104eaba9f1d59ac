-- The warehouse after the bulk build. `key` is a name without case and accents.
artist_rows AS (
    SELECT row_id AS artist_id, * EXCLUDE (row_id), lower(strip_accents(artist_name)) AS key
    FROM raw_artists
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY row_id) = 1
),
movement_names AS (
    SELECT row_number() OVER (ORDER BY min(artist_id)) AS movement_id,
           arg_min(movement, artist_id) AS movement_name, lower(strip_accents(movement)) AS key
    FROM artist_rows WHERE movement <> '' GROUP BY lower(strip_accents(movement))
),
artists AS (
    SELECT a.* EXCLUDE (birth_year, death_year, first_year, last_year, picture_count), m.movement_id,
           nullif(try_cast(round(try_cast(regexp_extract(
               COLUMNS('^(birth_year|death_year|first_year|last_year|picture_count)$'),
               '^ *([+-]?[0-9]+(\.[0-9])?)([0-9]*) *$', 1) AS DECIMAL(38, 1))) AS INTEGER), 0)
    FROM artist_rows a LEFT JOIN movement_names m ON m.key = lower(strip_accents(a.movement))
),
painting_rows AS (
    SELECT row_number() OVER (ORDER BY source DESC, row_id) AS painting_id, *,
           lower(strip_accents(artist_name)) AS key,
           try_cast(regexp_extract(date_year, '[0-9]{4}') AS INTEGER) AS written_year,
           nullif(written_year, 0) AS year,
           list_sort(list_distinct([
               lower(trim(tag, ' ')) FOR tag IN string_split(regexp_replace(tags, '[\[\]]', '', 'g'), ',')
               IF trim(tag, ' ') <> ''
           ])) AS tag_set
    FROM (
        SELECT 'gallery' AS source, * FROM gallery_paintings
        UNION ALL BY NAME
        SELECT 'archive' AS source, * RENAME (author_name AS artist_name, art_movement AS movement, tag AS tags)
        FROM archive_paintings
    )
),
paintings AS (
    SELECT p.*, a.artist_id FROM painting_rows p LEFT JOIN artists a USING (key)
),
style_items AS (
    SELECT painting_id, position, item, trim(item, ' ') AS name, lower(strip_accents(name)) AS key
    FROM painting_rows, unnest(string_split(style, ',')) WITH ORDINALITY AS items(item, position)
),
style_names AS (
    SELECT row_number() OVER (ORDER BY min((painting_id, position))) AS style_id,
           first(name ORDER BY painting_id, position) AS style_name, key
    FROM style_items WHERE position <= 3 AND key NOT IN ('', 'unknown') GROUP BY key
),
painting_styles AS (
    SELECT DISTINCT painting_id, style_id, style_name
    FROM style_items i JOIN style_names s ON s.key = lower(strip_accents(i.item))
),
school_items AS (
    SELECT artist_id, position, item, trim(item, ' ') AS name, lower(strip_accents(name)) AS item_key,
           -- The keys of the scraps of citations that are no institutions.
           item_key IN ('', 'painting', 'painting.', 's', 'portugal1914', 'p.120', '1882', 'february 25',
                        'no.1314', 'vol. xxvi') OR contains(item_key, 'daguerreobase') AS is_scrap
    FROM artist_rows, unnest(string_split(painting_school, ',')) WITH ORDINALITY AS items(item, position)
),
institution_names AS (
    SELECT row_number() OVER (ORDER BY min((artist_id, position))) AS institution_id,
           first(name ORDER BY artist_id, position) AS institution_name, item_key AS key
    FROM school_items WHERE position <= 6 AND NOT is_scrap GROUP BY item_key
),
artist_institutions AS (
    SELECT DISTINCT artist_id, institution_id, institution_name
    FROM school_items i JOIN institution_names n ON n.key = lower(strip_accents(i.item))
),
origins AS (
    SELECT kind, row_id, trim(name, ' ') AS entry_name, trim(country, ' ') AS origin_country
    FROM (
        SELECT 'style', * FROM style_origins
        UNION ALL SELECT 'movement', * FROM movement_origins
        UNION ALL SELECT 'institution', * FROM institution_origins
    ) AS lookups(kind, row_id, name, country)
),
entries AS (
    SELECT kind, id, name, key, origin_country AS origin, row_id IS NOT NULL AS matched
    FROM (
        SELECT 'style', * FROM style_names
        UNION ALL SELECT 'movement', * FROM movement_names
        UNION ALL SELECT 'institution', * FROM institution_names
    ) AS names(kind, id, name, key)
    LEFT JOIN (SELECT *, lower(strip_accents(entry_name)) AS key FROM origins) USING (kind, key)
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY row_id) = 1
),
styles AS (
    SELECT id AS style_id, name AS style_name, key, origin, first_date, last_date
    FROM entries LEFT JOIN (
        SELECT style_id AS id, nullif(min(written_year), 0) AS first_date, nullif(max(written_year), 0) AS last_date
        FROM painting_styles JOIN paintings USING (painting_id) GROUP BY ALL
    ) USING (id)
    WHERE kind = 'style'
),
movements AS (
    SELECT id AS movement_id, name AS movement_name, key, origin, period_start, period_end
    FROM entries LEFT JOIN (
        SELECT movement_id AS id,
               nullif(min(written_year), 0) AS period_start, nullif(max(written_year), 0) AS period_end
        FROM paintings JOIN artists USING (artist_id) GROUP BY ALL
    ) USING (id)
    WHERE kind = 'movement'
),
institutions AS (
    SELECT id AS institution_id, name AS institution_name, key, origin FROM entries WHERE kind = 'institution'
),
analytics AS (
    SELECT painting_id, p.date_year AS year, a.artist_name AS artist, a.gender, a.birth_year, a.nationality,
           a.citizenship, m.movement_name AS movement, m.period_start AS earliest_year_of_movement,
           m.origin AS movement_origin, i.institution_name AS institution, i.origin AS institution_location,
           s.style_name AS style, s.first_date AS earliest_year_of_style, s.origin AS style_origin,
           p.tags AS tags_of_painting
    FROM paintings p
    LEFT JOIN painting_styles USING (painting_id) LEFT JOIN styles s USING (style_id)
    LEFT JOIN artists a USING (artist_id) LEFT JOIN movements m USING (movement_id)
    LEFT JOIN artist_institutions USING (artist_id) LEFT JOIN institutions i USING (institution_id)
),
grouped AS (
    SELECT *
    FROM (
        SELECT DISTINCT painting_id, artist, gender, birth_year, nationality, citizenship, movement,
               earliest_year_of_movement, movement_origin, tags_of_painting
        FROM analytics
    )
    LEFT JOIN (
        SELECT painting_id,
               string_agg(item, ', ' ORDER BY place, item) FILTER (list = 'institution') AS institutions,
               string_agg(item, ', ' ORDER BY place, item) FILTER (list = 'institution_location')
                   AS institution_locations,
               string_agg(item, ', ' ORDER BY place, item) FILTER (list = 'style') AS styles,
               string_agg(item, ', ' ORDER BY place, item) FILTER (list = 'style_origin') AS style_origins
        FROM (
            SELECT painting_id, list, lower(strip_accents(value)) AS key,
                   icu_sort_key(lower(strip_accents(value)), 'en') AS place, min(value) AS item
            FROM analytics UNPIVOT (value FOR list IN (institution, institution_location, style, style_origin))
            GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (painting_id)
),
institution_styles AS (
    SELECT institution, style, count(*) AS amount
    FROM analytics WHERE institution IS NOT NULL AND style IS NOT NULL GROUP BY ALL
),
movement_styles AS (
    SELECT movement, style, count(*) AS amount
    FROM analytics WHERE lower(strip_accents(movement)) <> lower(strip_accents(style)) GROUP BY ALL
),
artist_amounts AS (
    SELECT artist, count(DISTINCT painting_id) AS amount FROM analytics WHERE artist IS NOT NULL GROUP BY ALL
),
movement_years AS (
    SELECT movement_name AS movement, year
    FROM paintings JOIN artists USING (artist_id) JOIN movement_names USING (movement_id)
    WHERE year IS NOT NULL
),
relations AS (
    SELECT relation, if(outgoing, owner, other) AS from_id, if(outgoing, other, owner) AS to_id,
           count(DISTINCT owner) = 2 AS both_sides
    FROM (
        SELECT lists.artist_id AS owner, named.artist_id AS other,
               CASE WHEN list LIKE 'influenced%' THEN 'influence'
                    WHEN list LIKE 'friends%' THEN 'friend' ELSE 'teaching' END AS relation,
               if(relation = 'friend', owner < other, list IN ('influenced_on', 'pupils')) AS outgoing
        FROM (
            SELECT artist_id, list, trim(unnest(string_split(cell, ',')), ' ') AS item
            FROM artist_rows
            UNPIVOT (cell FOR list IN (influenced_by, influenced_on, pupils, teachers, friends_and_coworkers))
        ) lists
        JOIN artist_rows named ON named.key = lower(strip_accents(item))
        WHERE item <> '' AND named.artist_id <> lists.artist_id
    )
    GROUP BY ALL
),
artist_feed AS (
    SELECT DISTINCT *, lower(strip_accents(artist_name)) AS key FROM artist_inserts
),
painting_feed AS (
    SELECT DISTINCT *, lower(strip_accents(artist_name)) AS key,
           try_cast(regexp_extract(date_year, '[0-9]{4}') AS INTEGER) AS written_year,
           nullif(written_year, 0) AS year,
           (SELECT count(*) FROM painting_rows) + dense_rank() OVER (ORDER BY seq) AS painting_id
    FROM painting_inserts
)
