SELECT * FROM analytics
