WITH RECURSIVE walk(id, cur, nxt, depth, path, visited) AS (
  SELECT id, id, parent_id, 0, coalesce(name, ''), [id] FROM themes
  UNION ALL
  SELECT w.id, t.id, t.parent_id, w.depth + 1, coalesce(t.name, '') || ' > ' || w.path, list_append(w.visited, t.id)
  FROM walk w JOIN themes t ON t.id = w.nxt
  WHERE NOT list_contains(w.visited, t.id)
), roots AS (
  SELECT w.id, w.cur AS root_id, r.name AS root_name FROM walk w JOIN themes r ON r.id = w.cur WHERE w.nxt IS NULL
)
SELECT min(r.root_name) AS RootTheme, count(*) AS NumberOfSets
FROM build_sets s LEFT JOIN roots r ON s.theme_id = r.id
GROUP BY lower(rtrim(r.root_name))
