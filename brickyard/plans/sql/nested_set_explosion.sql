WITH RECURSIVE primx AS (
  SELECT set_num, id FROM (SELECT set_num, id FROM (SELECT set_num, id, row_number() OVER (PARTITION BY set_num ORDER BY version ASC NULLS LAST, id) AS r FROM inventories) WHERE r = 1) WHERE set_num IN (SELECT set_num FROM build_sets)
), edges AS (
  SELECT p.set_num AS src, b.set_num AS dst, sum(b.quantity) AS m
  FROM inventory_sets b JOIN primx p ON b.inventory_id = p.id
  WHERE b.set_num IN (SELECT set_num FROM build_sets)
  GROUP BY ALL
), clo(root, cur, mult) AS (
  SELECT set_num, set_num, CAST(1 AS BIGINT) FROM primx
  UNION ALL
  SELECT c.root, e.dst, c.mult * e.m FROM clo c JOIN edges e ON e.src = c.cur
), content AS (
  SELECT p.set_num AS cur, l.part_num, l.color_id, sum(l.quantity) AS q
  FROM inventory_parts l JOIN primx p ON l.inventory_id = p.id WHERE l.quantity IS NOT NULL GROUP BY ALL
)
SELECT root AS set_num, part_num, color_id, CAST(sum(mult * q) AS BIGINT) AS quantity
FROM clo JOIN content USING (cur) GROUP BY ALL
