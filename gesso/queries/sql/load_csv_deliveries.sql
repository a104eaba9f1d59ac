WITH split AS (
    SELECT line_id,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') AS well_quoted,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
    FROM archive_lines WHERE line_no <> 1 AND line_text <> ''
),
checked AS (
    SELECT line_id,
           CASE WHEN NOT well_quoted THEN 'bad_quotes' WHEN len(fields) < 14 THEN 'too_few'
                WHEN len(fields) > 14 THEN 'too_many' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok'
                THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '\N')) FOR field IN fields]
           END AS v
    FROM split
)
SELECT line_id, status, v[1] AS author_name, v[2] AS genre, v[3] AS style, v[4] AS nationality,
       v[5] AS painting_school, v[6] AS art_movement, v[7] AS date_year, v[8] AS influenced_by,
       v[9] AS influenced_on, v[10] AS tag, v[11] AS pupils, v[12] AS locations, v[13] AS teachers,
       v[14] AS friends_and_coworkers
FROM checked
