SELECT CAST(sum(l.quantity) AS BIGINT) AS TotalPartsNeeded FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num
