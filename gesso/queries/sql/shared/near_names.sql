-- Every clean name with each clean name of an artist that is at most one edit away.
clean_names AS (
    SELECT key, trim(regexp_replace(
               if(len(parts) = 2, parts[2] || ' ' || parts[1], key), ' +', ' ', 'g'), ' ') AS clean
    FROM (
        SELECT key, string_split(key, ',') AS parts
        FROM (SELECT key FROM artist_rows UNION SELECT key FROM painting_rows)
    )
),
near_names AS (
    SELECT DISTINCT a.clean, b.clean AS near, (a.clean <> b.clean)::INTEGER AS edits
    FROM clean_names a, (FROM clean_names SEMI JOIN artist_rows USING (key)) b
    WHERE a.clean <> '' AND b.clean <> '' AND abs(length(a.clean) - length(b.clean)) <= 1
      -- `levenshtein` counts bytes, up to four for a character, so it can only narrow the search.
      AND CASE WHEN levenshtein(a.clean, b.clean) <= 4 THEN list_bool_or([
              left(a.clean, kept) = left(b.clean, kept)
              AND substr(a.clean, kept + if(length(a.clean) < length(b.clean), 1, 2))
                = substr(b.clean, kept + if(length(b.clean) < length(a.clean), 1, 2))
              FOR kept IN range(length(a.clean) + 1)
          ]) END
)
