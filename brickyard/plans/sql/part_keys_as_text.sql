SELECT substring(part_num, 1, 20) AS part_num FROM parts
