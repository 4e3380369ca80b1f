SELECT s.set_num, s.year, l.inventory_id, l.part_num, l.color_id, l.quantity, l.is_spare FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num
