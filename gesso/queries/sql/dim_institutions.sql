SELECT institution_id, institution_name FROM institution_names
