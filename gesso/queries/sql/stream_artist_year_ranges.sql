SELECT artist_id, count(*) AS new_paintings,
       least(min(first_year), min(year)) AS first_year, greatest(max(last_year), max(year)) AS last_year
FROM artists JOIN painting_feed USING (key) GROUP BY artist_id
