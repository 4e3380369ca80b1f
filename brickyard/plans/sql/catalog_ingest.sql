WITH c AS (
SELECT 'themes' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_loaded
FROM themes
UNION ALL
SELECT 'colors' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM colors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_loaded
FROM colors
UNION ALL
SELECT 'part_categories' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM part_categories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_loaded
FROM part_categories
UNION ALL
SELECT 'parts' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE part_num IS NOT NULL AND part_num NOT IN (SELECT part_num FROM parts WHERE part_num IS NOT NULL GROUP BY part_num HAVING count(*) > 1)) AS rows_loaded
FROM parts
UNION ALL
SELECT 'build_sets' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE set_num IS NOT NULL AND set_num NOT IN (SELECT set_num FROM build_sets WHERE set_num IS NOT NULL GROUP BY set_num HAVING count(*) > 1)) AS rows_loaded
FROM build_sets
UNION ALL
SELECT 'inventories' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM inventories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS rows_loaded
FROM inventories
UNION ALL
SELECT 'inventory_parts', count(*), count(*) FILTER (WHERE inventory_id IS NOT NULL AND part_num IS NOT NULL AND quantity >= 1) FROM inventory_parts
UNION ALL
SELECT 'inventory_sets', count(*), count(*) FILTER (WHERE NOT coalesce(quantity < 1, false)) FROM inventory_sets
UNION ALL
SELECT 'part_relationships', count(*), count(*) FILTER (WHERE rel_type IS NOT NULL AND child_part_num IS NOT NULL AND parent_part_num IS NOT NULL) FROM part_relationships
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_quarantined FROM c
