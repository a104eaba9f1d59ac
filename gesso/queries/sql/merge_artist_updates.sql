WITH updates AS (
    SELECT key, min(seq) AS seq, arg_min(artist_name, seq) AS artist_name, count(*) AS inserts,
           arg_max(COLUMNS(* EXCLUDE (key, seq, entered_at, artist_name)), seq)
    FROM artist_feed WHERE key IS NOT NULL GROUP BY key
)
SELECT coalesce(a.artist_id, (SELECT coalesce(max(artist_id), 0) FROM artists)
                             + row_number() OVER (PARTITION BY a.artist_id ORDER BY seq)) AS artist_id,
       coalesce(a.artist_name, u.artist_name) AS artist_name,
       coalesce(u.nationality, a.nationality) AS nationality, coalesce(u.citizenship, a.citizenship) AS citizenship,
       coalesce(u.gender, a.gender) AS gender, coalesce(u.styles, a.styles) AS styles,
       coalesce(u.movement, a.movement) AS movement, coalesce(u.birth_year, a.birth_year) AS birth_year,
       coalesce(u.death_year, a.death_year) AS death_year, coalesce(u.first_year, a.first_year) AS first_year,
       coalesce(u.last_year, a.last_year) AS last_year,
       coalesce(u.painting_school, a.painting_school) AS painting_school,
       a.artist_id IS NULL AS is_new, coalesce(inserts, 0) AS inserts
FROM artists a FULL JOIN updates u USING (key)
