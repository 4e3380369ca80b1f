WITH RECURSIVE e AS (
  SELECT child_part_num AS a, parent_part_num AS b FROM part_relationships
  UNION SELECT parent_part_num, child_part_num FROM part_relationships
), reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), fam AS (SELECT node AS part_num, min(other) AS family FROM reach GROUP BY node)
SELECT coalesce(f.family, l.part_num) AS family, count(DISTINCT l.part_num) AS parts, CAST(sum(l.quantity) AS BIGINT) AS Frequency
FROM inventory_parts l LEFT JOIN fam f ON f.part_num = l.part_num GROUP BY 1
