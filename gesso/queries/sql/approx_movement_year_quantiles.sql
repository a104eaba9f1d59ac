SELECT movement, len(years) AS dated_paintings, years[(5 * len(years) + 99) // 100] AS year_p05,
       years[(50 * len(years) + 99) // 100] AS year_p50, years[(95 * len(years) + 99) // 100] AS year_p95
FROM (SELECT movement, list(year ORDER BY year) AS years FROM movement_years GROUP BY movement)
