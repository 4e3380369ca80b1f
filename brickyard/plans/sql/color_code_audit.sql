SELECT id, name, rgb, CASE WHEN rgb IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM colors WHERE rgb IS NULL OR NOT regexp_full_match(rgb, '[0-9a-fA-F]{6}')
