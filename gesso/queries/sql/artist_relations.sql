SELECT * FROM relations
