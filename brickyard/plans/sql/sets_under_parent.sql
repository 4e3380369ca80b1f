SELECT s.name AS SetName, s.year AS Released, s.num_parts AS Parts, p.name AS ParentTheme, t.name AS SubTheme
FROM build_sets s JOIN themes t ON s.theme_id = t.id JOIN themes p ON t.parent_id = p.id
WHERE lower(rtrim(p.name)) = lower(rtrim('Harbor'))
