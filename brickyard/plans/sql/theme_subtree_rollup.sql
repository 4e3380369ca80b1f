WITH RECURSIVE walk(id, cur, nxt, depth, path, visited) AS (
  SELECT id, id, parent_id, 0, coalesce(name, ''), [id] FROM themes
  UNION ALL
  SELECT w.id, t.id, t.parent_id, w.depth + 1, coalesce(t.name, '') || ' > ' || w.path, list_append(w.visited, t.id)
  FROM walk w JOIN themes t ON t.id = w.nxt
  WHERE NOT list_contains(w.visited, t.id)
), roots AS (
  SELECT w.id, w.cur AS root_id, r.name AS root_name FROM walk w JOIN themes r ON r.id = w.cur WHERE w.nxt IS NULL
),
per_theme AS (SELECT theme_id, count(*) AS n, sum(num_parts) AS p FROM build_sets GROUP BY theme_id),
links AS (SELECT DISTINCT id, cur FROM walk)
SELECT t.id, t.name, count(DISTINCT l.id) AS subtree_themes,
       CAST(coalesce(sum(pt.n), 0) AS BIGINT) AS sets, CAST(coalesce(sum(pt.p), 0) AS BIGINT) AS declared_parts
FROM themes t JOIN links l ON l.cur = t.id LEFT JOIN per_theme pt ON pt.theme_id = l.id
GROUP BY t.id, t.name
