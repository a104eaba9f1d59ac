WITH updates AS (
    SELECT key, arg_max(COLUMNS('^(gender|birth_year|nationality|citizenship|movement|painting_school)$'), seq),
           max(seq) FILTER (movement IS NOT NULL) AS movement_seq,
           max(seq) FILTER (painting_school IS NOT NULL) AS school_seq
    FROM artist_feed WHERE key IS NOT NULL GROUP BY key
),
all_movements AS (
    FROM (
        FROM movements
        UNION ALL BY NAME
        SELECT movement AS movement_name, lower(strip_accents(movement)) AS key, movement_seq FROM updates
    )
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY movement_seq NULLS FIRST) = 1
),
supplied AS (
    SELECT u.key AS artist_key, school_seq, position, trim(item, ' ') AS institution_name,
           lower(strip_accents(institution_name)) AS key
    FROM updates u, unnest(string_split(painting_school, ',')) WITH ORDINALITY AS items(item, position)
),
all_schools AS (
    FROM (FROM institutions UNION ALL BY NAME FROM supplied)
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY school_seq NULLS FIRST, position) = 1
),
links AS (
    SELECT artist_id, s.key FROM supplied s JOIN artists a ON a.key = s.artist_key
    UNION SELECT artist_id, i.key
          FROM artists a JOIN artist_institutions USING (artist_id) JOIN institutions i USING (institution_id)
          WHERE NOT EXISTS (FROM supplied s WHERE s.artist_key = a.key)
),
afterwards AS (
    SELECT painting_id, p.date_year AS year, a.artist_name AS artist, coalesce(u.gender, a.gender) AS gender,
           coalesce(u.birth_year, a.birth_year) AS birth_year, coalesce(u.nationality, a.nationality) AS nationality,
           coalesce(u.citizenship, a.citizenship) AS citizenship, m.movement_name AS movement,
           m.period_start AS earliest_year_of_movement, m.origin AS movement_origin, i.institution_name AS institution,
           i.origin AS institution_location, s.style_name AS style, s.first_date AS earliest_year_of_style,
           s.origin AS style_origin, p.tags AS tags_of_painting
    FROM paintings p
    LEFT JOIN painting_styles USING (painting_id) LEFT JOIN styles s USING (style_id)
    LEFT JOIN artists a USING (artist_id) LEFT JOIN links l USING (artist_id) LEFT JOIN all_schools i ON i.key = l.key
    LEFT JOIN updates u ON u.key = a.key
    LEFT JOIN all_movements m ON m.key = lower(strip_accents(coalesce(u.movement, nullif(a.movement, ''))))
),
compared AS (
    SELECT true AS is_after, * FROM (FROM afterwards EXCEPT FROM analytics)
    UNION ALL SELECT false, * FROM (FROM analytics EXCEPT FROM afterwards)
)
SELECT CASE WHEN count(*) OVER same = 2 THEN 'updated' WHEN is_after THEN 'added' ELSE 'removed' END AS change,
       * EXCLUDE (is_after)
FROM compared WINDOW same AS (PARTITION BY painting_id, institution, style)
QUALIFY is_after = max(is_after) OVER same
