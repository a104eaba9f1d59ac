SELECT * FROM rebuilt_analytics
