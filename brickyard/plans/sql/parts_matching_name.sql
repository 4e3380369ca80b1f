SELECT p.part_num, p.name, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS pieces
FROM parts p LEFT JOIN inventory_parts l ON l.part_num = p.part_num
WHERE p.name ILIKE '%1 x 2%' GROUP BY p.part_num, p.name
