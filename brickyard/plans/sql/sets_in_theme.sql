SELECT s.name AS SetName, t.name AS Theme, s.num_parts AS NumberOfParts, s.year AS Released
FROM build_sets s JOIN themes t ON s.theme_id = t.id
WHERE t.name ILIKE '%Harbor%'
