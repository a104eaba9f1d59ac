SELECT * FROM painting_styles
