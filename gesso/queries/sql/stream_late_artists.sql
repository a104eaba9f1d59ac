SELECT p.seq AS painting_seq, a.seq AS artist_seq, a.artist_name,
       (epoch_us(a.entered_at) - epoch_us(p.entered_at)) // 1000000 AS wait_seconds
FROM painting_feed p JOIN artist_feed a USING (key) ANTI JOIN artists USING (key)
WHERE a.artist_name <> '' AND a.entered_at > p.entered_at AND a.entered_at <= p.entered_at + INTERVAL 168 HOURS
