SELECT 'themes_parent' AS check_name, count(*) AS bad_rows, count(DISTINCT c.parent_id) AS bad_keys
FROM themes c WHERE c.parent_id IS NOT NULL AND c.parent_id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL)
UNION ALL
SELECT 'sets_theme' AS check_name, count(*) AS bad_rows, count(DISTINCT c.theme_id) AS bad_keys
FROM build_sets c WHERE c.theme_id IS NOT NULL AND c.theme_id NOT IN (SELECT id FROM themes WHERE id IS NOT NULL)
UNION ALL
SELECT 'inventories_set' AS check_name, count(*) AS bad_rows, count(DISTINCT c.set_num) AS bad_keys
FROM inventories c WHERE c.set_num IS NOT NULL AND c.set_num NOT IN (SELECT set_num FROM build_sets WHERE set_num IS NOT NULL)
UNION ALL
SELECT 'lines_inventory' AS check_name, count(*) AS bad_rows, count(DISTINCT c.inventory_id) AS bad_keys
FROM inventory_parts c WHERE c.inventory_id IS NOT NULL AND c.inventory_id NOT IN (SELECT id FROM inventories WHERE id IS NOT NULL)
UNION ALL
SELECT 'lines_part' AS check_name, count(*) AS bad_rows, count(DISTINCT c.part_num) AS bad_keys
FROM inventory_parts c WHERE c.part_num IS NOT NULL AND c.part_num NOT IN (SELECT part_num FROM parts WHERE part_num IS NOT NULL)
UNION ALL
SELECT 'lines_color' AS check_name, count(*) AS bad_rows, count(DISTINCT c.color_id) AS bad_keys
FROM inventory_parts c WHERE c.color_id IS NOT NULL AND c.color_id NOT IN (SELECT id FROM colors WHERE id IS NOT NULL)
UNION ALL
SELECT 'bundles_inventory' AS check_name, count(*) AS bad_rows, count(DISTINCT c.inventory_id) AS bad_keys
FROM inventory_sets c WHERE c.inventory_id IS NOT NULL AND c.inventory_id NOT IN (SELECT id FROM inventories WHERE id IS NOT NULL)
UNION ALL
SELECT 'bundles_set' AS check_name, count(*) AS bad_rows, count(DISTINCT c.set_num) AS bad_keys
FROM inventory_sets c WHERE c.set_num IS NOT NULL AND c.set_num NOT IN (SELECT set_num FROM build_sets WHERE set_num IS NOT NULL)
UNION ALL
SELECT 'parts_category' AS check_name, count(*) AS bad_rows, count(DISTINCT c.part_cat_id) AS bad_keys
FROM parts c WHERE c.part_cat_id IS NOT NULL AND c.part_cat_id NOT IN (SELECT id FROM part_categories WHERE id IS NOT NULL)
UNION ALL
SELECT 'relationships_child' AS check_name, count(*) AS bad_rows, count(DISTINCT c.child_part_num) AS bad_keys
FROM part_relationships c WHERE c.child_part_num IS NOT NULL AND c.child_part_num NOT IN (SELECT part_num FROM parts WHERE part_num IS NOT NULL)
UNION ALL
SELECT 'relationships_parent' AS check_name, count(*) AS bad_rows, count(DISTINCT c.parent_part_num) AS bad_keys
FROM part_relationships c WHERE c.parent_part_num IS NOT NULL AND c.parent_part_num NOT IN (SELECT part_num FROM parts WHERE part_num IS NOT NULL)
