SELECT * EXCLUDE (key, written_year, year, tag_set) FROM painting_rows
