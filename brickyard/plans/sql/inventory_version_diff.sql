WITH v AS (
  SELECT set_num, id, lead(id) OVER (PARTITION BY set_num ORDER BY version, id) AS nxt FROM inventories WHERE version IS NOT NULL
), pairs AS (SELECT set_num, id AS f, nxt AS t FROM v WHERE nxt IS NOT NULL),
c AS (SELECT inventory_id, part_num, color_id, coalesce(sum(quantity), 0) AS q FROM inventory_parts GROUP BY ALL),
u AS (
  SELECT p.set_num, p.f, p.t, c.part_num, c.color_id, c.q AS qf, 0 AS qt FROM pairs p JOIN c ON c.inventory_id = p.f
  UNION ALL
  SELECT p.set_num, p.f, p.t, c.part_num, c.color_id, 0, c.q FROM pairs p JOIN c ON c.inventory_id = p.t
)
SELECT set_num, f AS from_inventory, t AS to_inventory, part_num, color_id,
       CAST(sum(qf) AS BIGINT) AS qty_from, CAST(sum(qt) AS BIGINT) AS qty_to
FROM u GROUP BY ALL HAVING sum(qf) <> sum(qt)
