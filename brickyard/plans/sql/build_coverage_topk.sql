WITH valid AS (
  SELECT DISTINCT * FROM part_list_changes
  WHERE quantity IS NOT NULL AND NOT regexp_full_match(part_num, '\s*')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, part_num, color_id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM valid
), held AS (
  SELECT list_id, part_num, color_id, quantity AS held FROM ranked WHERE r = 1 AND quantity > 0 AND color_id IS NOT NULL
), req AS (
  SELECT p.set_num, l.part_num, l.color_id, sum(l.quantity) AS required
  FROM inventory_parts l JOIN (SELECT set_num, id FROM (SELECT set_num, id, row_number() OVER (PARTITION BY set_num ORDER BY version ASC NULLS LAST, id) AS r FROM inventories) WHERE r = 1) p ON l.inventory_id = p.id
  WHERE p.set_num IN (SELECT set_num FROM build_sets)
    AND lower(l.is_spare) IN ('f', 'false') AND l.color_id IS NOT NULL AND l.quantity > 0
  GROUP BY ALL
), totals AS (
  SELECT set_num, count(*) AS keys, sum(required) AS total FROM req GROUP BY set_num
),
cov AS (
  SELECT h.list_id, r.set_num, CAST(sum(least(h.held, r.required)) AS DOUBLE) / max(t.total) AS coverage
  FROM req r JOIN held h USING (part_num, color_id) JOIN totals t USING (set_num) GROUP BY 1, 2
)
SELECT list_id, CAST(rank AS INTEGER) AS rank, set_num, coverage FROM (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY coverage DESC, set_num) AS rank FROM cov WHERE coverage > 0
) WHERE rank <= 10
