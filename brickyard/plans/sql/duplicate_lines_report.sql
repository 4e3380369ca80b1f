SELECT inventory_id, part_num, color_id, quantity, is_spare, img_url, count(*) AS copies
FROM inventory_parts GROUP BY ALL HAVING count(*) >= 2
