WITH stored AS (SELECT * EXCLUDE (is_new) FROM fed_analytics)
SELECT 'first' AS side, row_number() OVER (ORDER BY painting_id, institution NULLS FIRST, style NULLS FIRST) AS row_no, *
FROM stored QUALIFY row_no <= 20
UNION ALL
SELECT 'newest', row_number() OVER (ORDER BY painting_id DESC, institution DESC, style DESC) AS row_no, *
FROM stored QUALIFY row_no <= 5
