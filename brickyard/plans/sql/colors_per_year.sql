SELECT s.year, count(DISTINCT l.color_id) AS colors, count(DISTINCT s.set_num) AS sets
FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num WHERE s.year IS NOT NULL GROUP BY s.year
