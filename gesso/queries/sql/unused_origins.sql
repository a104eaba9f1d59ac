SELECT kind, row_id, entry_name, origin_country, if(id IS NULL, 'no_match', 'repeated') AS reason
FROM (SELECT *, lower(strip_accents(entry_name)) AS key FROM origins) LEFT JOIN entries USING (kind, key)
QUALIFY id IS NULL OR row_id > min(row_id) OVER (PARTITION BY kind, key)
