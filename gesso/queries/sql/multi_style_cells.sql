SELECT style_cell, arg_min(trim(written, ' '), position) AS item
FROM (
    SELECT arg_min(style, painting_id) AS style_cell
    FROM painting_rows WHERE contains(style, ',') GROUP BY lower(strip_accents(style))
), unnest(string_split(style_cell, ',')) WITH ORDINALITY AS items(written, position)
WHERE position <= 3 GROUP BY style_cell, lower(strip_accents(trim(written, ' ')))
