SELECT substring(part_num, 1, 20) AS part_num, name, part_cat_id, part_material FROM parts
