SELECT style_id, style_name FROM style_names
