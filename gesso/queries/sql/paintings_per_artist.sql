SELECT *, rank() OVER (ORDER BY amount DESC) AS place FROM artist_amounts
