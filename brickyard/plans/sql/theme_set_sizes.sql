SELECT s.name, s.year, s.num_parts
FROM build_sets s JOIN themes t ON s.theme_id = t.id
WHERE t.name ILIKE '%Patrol%'
