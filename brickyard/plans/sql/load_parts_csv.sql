SELECT part_num, name, part_cat_id, part_material FROM parts
