SELECT row_id, artist_id, year AS painted_year, if(year < birth_year, 'before_birth', 'after_death') AS problem,
       if(year < birth_year, birth_year - year::BIGINT, year::BIGINT - death_year) AS years_off
FROM paintings JOIN artists USING (artist_id) WHERE year < birth_year OR year > death_year
