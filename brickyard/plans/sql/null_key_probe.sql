SELECT count(part_num) AS CountedKeys FROM parts WHERE part_num IS NULL
