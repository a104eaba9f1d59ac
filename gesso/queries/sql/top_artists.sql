SELECT row_number() OVER (ORDER BY amount DESC, icu_sort_key(lower(strip_accents(artist)), 'en')) AS row_no, *
FROM artist_amounts QUALIFY row_no <= 20
