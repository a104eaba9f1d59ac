SELECT *
FROM (
    SELECT movement, count(*) AS dated_paintings, list(year ORDER BY year)[(count(*) + 1) // 2] AS median_year
    FROM movement_years GROUP BY movement
)
JOIN (
    SELECT movement, year // 10 * 10 AS peak_decade, count(*) AS peak_paintings
    FROM movement_years GROUP BY movement, peak_decade
    QUALIFY row_number() OVER (PARTITION BY movement ORDER BY count(*) DESC, peak_decade) = 1
) USING (movement)
