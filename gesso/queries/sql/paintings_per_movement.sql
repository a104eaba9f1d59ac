SELECT movement, count(DISTINCT painting_id) AS amount, rank() OVER (ORDER BY amount) AS place
FROM analytics WHERE movement IS NOT NULL GROUP BY movement
