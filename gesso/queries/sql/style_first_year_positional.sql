SELECT style_name,
       min(try_cast(regexp_extract(substr(date_year, instr(date_year, ' ') + 1, 4), '[0-9]{4}') AS INTEGER))
           AS positional_year,
       min(written_year) AS pattern_year
FROM painting_rows JOIN painting_styles USING (painting_id) WHERE written_year IS NOT NULL GROUP BY ALL
