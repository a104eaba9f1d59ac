WITH tagged AS (
    SELECT painting_id, unnest(tag_set) AS tag FROM painting_rows SEMI JOIN painting_styles USING (painting_id)
),
sets AS (
    SELECT *, count(*) OVER (PARTITION BY tag_set) AS with_tags
    FROM (
        SELECT painting_id, tag AS tag_set FROM tagged
        UNION ALL
        SELECT a.painting_id, a.tag || ', ' || b.tag
        FROM tagged a JOIN tagged b ON a.painting_id = b.painting_id AND a.tag < b.tag
    )
),
links AS (
    SELECT *, count(*) OVER (PARTITION BY style_id) AS in_style, count(DISTINCT painting_id) OVER () AS n
    FROM painting_styles SEMI JOIN tagged USING (painting_id)
)
SELECT tag_set, style_name AS style, count(*) AS paintings, count(*) / with_tags AS confidence,
       confidence / (in_style / n) AS lift
FROM sets JOIN links USING (painting_id)
GROUP BY tag_set, style_name, with_tags, in_style, n
HAVING count(*) >= 5 AND count(*) >= n / 5000 AND confidence >= 0.5
