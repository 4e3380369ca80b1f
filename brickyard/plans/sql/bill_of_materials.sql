SELECT s.set_num, s.name, s.year, s.num_parts, l.part_num, CAST(l.quantity AS DECIMAL(18, 0)) AS quantity,
       CAST(l.color_id AS VARCHAR) AS color_id
FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num ORDER BY i.id
