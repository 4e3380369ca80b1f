WITH RECURSIVE walk(id, cur, nxt, depth, path, visited) AS (
  SELECT id, id, parent_id, 0, coalesce(name, ''), [id] FROM themes
  UNION ALL
  SELECT w.id, t.id, t.parent_id, w.depth + 1, coalesce(t.name, '') || ' > ' || w.path, list_append(w.visited, t.id)
  FROM walk w JOIN themes t ON t.id = w.nxt
  WHERE NOT list_contains(w.visited, t.id)
), roots AS (
  SELECT w.id, w.cur AS root_id, r.name AS root_name FROM walk w JOIN themes r ON r.id = w.cur WHERE w.nxt IS NULL
),
per_root AS (
  SELECT r.root_id, l.color_id, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS pieces
  FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num
  LEFT JOIN roots r ON r.id = s.theme_id
  WHERE l.color_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.root_id, CAST(p.rank AS INTEGER) AS rank, p.color_id, c.name AS color_name, p.pieces FROM (
  SELECT *, row_number() OVER (PARTITION BY root_id ORDER BY pieces DESC, color_id) AS rank FROM per_root
) p LEFT JOIN colors c ON c.id = p.color_id
WHERE p.rank <= 5
