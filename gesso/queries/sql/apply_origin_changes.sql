WITH latest AS (
    SELECT kind, lower(strip_accents(trim(entry_name, ' '))) AS key,
           last(trim(origin_country, ' ') ORDER BY change_id) AS origin
    FROM origin_changes GROUP BY ALL
)
SELECT painting_id, institution, style,
       if(m.key IS NULL, movement_origin, m.origin) AS movement_origin,
       if(i.key IS NULL, institution_location, i.origin) AS institution_location,
       if(s.key IS NULL, style_origin, s.origin) AS style_origin
FROM analytics
LEFT JOIN latest m ON m.kind = 'movement' AND m.key = lower(strip_accents(movement))
LEFT JOIN latest i ON i.kind = 'institution' AND i.key = lower(strip_accents(institution))
LEFT JOIN latest s ON s.kind = 'style' AND s.key = lower(strip_accents(style))
EXCEPT
SELECT painting_id, institution, style, movement_origin, institution_location, style_origin FROM analytics
