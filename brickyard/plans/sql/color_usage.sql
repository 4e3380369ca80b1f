SELECT l.color_id, c.name AS color_name, CASE c.is_trans WHEN 't' THEN true WHEN 'f' THEN false END AS is_trans,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS pieces, count(DISTINCT i.set_num) AS sets
FROM inventory_parts l LEFT JOIN inventories i ON l.inventory_id = i.id LEFT JOIN colors c ON c.id = l.color_id
GROUP BY 1, 2, 3
