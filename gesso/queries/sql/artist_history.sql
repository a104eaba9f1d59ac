WITH records AS (
    SELECT key, seq, artist_id, artist_name, nationality, citizenship, gender, styles, movement, birth_year,
           death_year, first_year, last_year, painting_school
    FROM (FROM artists UNION ALL BY NAME FROM artist_feed WHERE key IS NOT NULL)
),
people AS (
    SELECT key, artist_name,
           coalesce(artist_id, (SELECT coalesce(max(artist_id), 0) FROM artists)
                               + row_number() OVER (PARTITION BY artist_id ORDER BY seq)) AS artist_id
    FROM (FROM records QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq NULLS FIRST) = 1)
),
states AS (
    SELECT key, seq, last_value(COLUMNS(* EXCLUDE (key, seq, artist_id, artist_name)) IGNORE NULLS)
                         OVER (PARTITION BY key ORDER BY seq NULLS FIRST)
    FROM records
),
openings AS (
    FROM (
        SELECT *, row(nationality, citizenship, gender, styles, movement, birth_year, death_year, first_year,
                      last_year, painting_school) AS fields
        FROM states
    )
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY key ORDER BY seq NULLS FIRST)
),
versions AS (
    SELECT row_number() OVER line AS version, seq AS valid_from, lead(seq) OVER line AS valid_to, * EXCLUDE (seq, fields)
    FROM openings WINDOW line AS (PARTITION BY key ORDER BY seq NULLS FIRST)
)
SELECT artist_id, artist_name, v.* EXCLUDE (key),
       (SELECT count(*) FROM painting_feed p
        WHERE p.key = v.key AND coalesce(p.seq >= valid_from, true) AND coalesce(p.seq < valid_to, true)) AS paintings
FROM versions v JOIN people ON v.key IS NOT DISTINCT FROM people.key
