SELECT part_num, name, part_cat_id FROM parts p WHERE NOT EXISTS (SELECT 1 FROM inventory_parts l WHERE l.part_num = p.part_num)
