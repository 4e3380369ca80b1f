WITH c AS (
  SELECT inventory_id, sum(quantity) AS c FROM inventory_parts
  WHERE lower(is_spare) IN ('f', 'false') AND quantity > 0 GROUP BY inventory_id
)
SELECT s.set_num, p.id AS inventory_id, s.num_parts, CAST(coalesce(c.c, 0) AS BIGINT) AS counted_parts,
       CAST(s.num_parts - coalesce(c.c, 0) AS BIGINT) AS difference
FROM build_sets s JOIN (SELECT set_num, id FROM (SELECT set_num, id, row_number() OVER (PARTITION BY set_num ORDER BY version ASC NULLS LAST, id) AS r FROM inventories) WHERE r = 1) p ON p.set_num = s.set_num LEFT JOIN c ON c.inventory_id = p.id
WHERE s.num_parts IS NULL OR s.num_parts <> coalesce(c.c, 0)
