WITH tagged AS (SELECT painting_id, unnest(tag_set) AS tag FROM painting_rows)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS paintings
FROM tagged a JOIN tagged b ON a.painting_id = b.painting_id AND a.tag < b.tag
GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM painting_rows)
