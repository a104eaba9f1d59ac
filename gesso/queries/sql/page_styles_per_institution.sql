SELECT row_number() OVER (ORDER BY icu_sort_key(lower(strip_accents(institution)), 'en'), amount DESC,
                                   icu_sort_key(lower(strip_accents(style)), 'en')) AS row_no, *
FROM institution_styles QUALIFY row_no BETWEEN 36 AND 55
