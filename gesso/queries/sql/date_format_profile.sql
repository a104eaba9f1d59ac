SELECT regexp_replace(regexp_replace(date_year, '[0-9]', '9', 'g'), '\p{L}+', 'a', 'g') AS shape,
       count(*) AS paintings, count(year) AS with_year, min(year) AS earliest, max(year) AS latest,
       min(date_year) AS example
FROM painting_rows WHERE date_year IS NOT NULL GROUP BY shape
