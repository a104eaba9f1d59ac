SELECT painting_id, style_id, style_name FROM style_items JOIN style_names USING (key)
EXCEPT
SELECT * FROM painting_styles
