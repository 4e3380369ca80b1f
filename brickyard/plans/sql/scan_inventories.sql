SELECT id, version, set_num FROM inventories
