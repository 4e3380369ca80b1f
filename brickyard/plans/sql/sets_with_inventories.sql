SELECT s.*, i.id, i.version, i.set_num AS inventory_set_num FROM build_sets s JOIN inventories i ON s.set_num = i.set_num
