SELECT * FROM origins
