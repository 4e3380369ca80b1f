SELECT i.id, i.set_num, p.part_num, p.quantity, p.color_id
FROM inventory_parts p JOIN inventories i ON i.id = p.inventory_id
ORDER BY i.set_num
