SELECT style_name, first_date, last_date FROM styles
