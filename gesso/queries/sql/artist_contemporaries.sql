WITH members AS (FROM artist_institutions JOIN artists USING (artist_id) WHERE first_year <= last_year)
SELECT a.artist_id, a.institution_name AS institution,
       count(*) FILTER (b.artist_id <> a.artist_id AND b.first_year <= a.last_year AND a.first_year <= b.last_year)
           AS contemporaries,
       count(*) FILTER (b.last_year < a.first_year) AS predecessors
FROM members a JOIN members b USING (institution_id) GROUP BY ALL
