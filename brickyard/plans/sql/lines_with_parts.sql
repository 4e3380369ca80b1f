SELECT l.*, p.part_num AS catalog_part_num, p.name FROM inventory_parts l JOIN parts p ON l.part_num = p.part_num
