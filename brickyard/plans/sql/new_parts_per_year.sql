WITH f AS (SELECT l.part_num, min(s.year) AS y FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num WHERE s.year IS NOT NULL GROUP BY l.part_num)
SELECT y AS year, count(*) AS new_parts FROM f GROUP BY y
