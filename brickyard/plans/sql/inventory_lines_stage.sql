SELECT CAST(i.id AS DECIMAL(18, 0)) AS id, i.set_num, l.part_num, CAST(l.quantity AS DECIMAL(18, 0)) AS quantity,
       CAST(l.color_id AS VARCHAR) AS color_id
FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id
