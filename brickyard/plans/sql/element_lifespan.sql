SELECT l.part_num, l.color_id, min(s.year) AS first_year, max(s.year) AS last_year, count(DISTINCT s.set_num) AS sets
FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num GROUP BY 1, 2
