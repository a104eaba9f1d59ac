SELECT * FROM grouped
