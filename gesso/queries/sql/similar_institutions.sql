WITH profiles AS (
    SELECT *, sqrt(sum(amount * amount) OVER (PARTITION BY institution)) AS norm
    FROM institution_styles JOIN institution_names ON institution_name = institution
)
SELECT institution,
       row_number() OVER (PARTITION BY institution ORDER BY round(similarity, 9) DESC, institution_id) AS row_no,
       neighbour, similarity
FROM (
    SELECT a.institution, b.institution AS neighbour, b.institution_id,
           sum(a.amount * b.amount) / any_value(a.norm * b.norm) AS similarity
    FROM profiles a JOIN profiles b ON a.style = b.style AND a.institution <> b.institution GROUP BY ALL
)
QUALIFY row_no <= 5
