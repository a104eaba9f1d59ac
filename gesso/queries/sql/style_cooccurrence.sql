WITH links AS (SELECT *, count(*) OVER (PARTITION BY style_id) AS uses FROM painting_styles)
SELECT a.style_name AS style_a, b.style_name AS style_b, count(*) AS paintings,
       count(*) * (SELECT count(DISTINCT painting_id) FROM links) / (a.uses * b.uses) AS lift,
       count(*) / (a.uses + b.uses - count(*)) AS jaccard
FROM links a JOIN links b ON a.painting_id = b.painting_id AND a.style_id < b.style_id
GROUP BY style_a, style_b, a.uses, b.uses
