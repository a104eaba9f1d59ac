SELECT style_name AS style, row_number() OVER (PARTITION BY style_name ORDER BY count(*) DESC, tag) AS row_no,
       tag, count(*) AS paintings, count(*) / uses AS share
FROM (SELECT *, count(*) OVER (PARTITION BY style_id) AS uses FROM painting_styles)
JOIN (SELECT painting_id, unnest(tag_set) AS tag FROM painting_rows) USING (painting_id)
GROUP BY style_name, tag, uses QUALIFY row_no <= 10
