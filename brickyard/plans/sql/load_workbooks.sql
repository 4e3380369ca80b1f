SELECT s.year, min(p.name) AS ParentTheme, count(*) AS SetsReleased
FROM build_sets s JOIN themes t ON s.theme_id = t.id JOIN themes p ON t.parent_id = p.id
WHERE s.year IS NOT NULL
GROUP BY s.year, lower(rtrim(p.name))
