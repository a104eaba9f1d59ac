SELECT style_id, style_name, is_new, count(painting_id) AS new_links
FROM fed_styles LEFT JOIN new_painting_styles USING (style_id) GROUP BY ALL
