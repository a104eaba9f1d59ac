SELECT * FROM grouped WHERE contains(styles, ',')
