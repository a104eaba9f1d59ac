SELECT min(place) AS place_name, count(DISTINCT painting_id) AS paintings, count(artist_id) AS artists_born,
       min(year) AS first_year, max(year) AS last_year
FROM (
    SELECT trim(unnest(string_split(locations, ',')), ' ') AS place, painting_id, year FROM painting_rows
    UNION ALL BY NAME
    SELECT trim(birth_place, ' ') AS place, artist_id FROM artists
)
WHERE place <> '' GROUP BY lower(strip_accents(place))
