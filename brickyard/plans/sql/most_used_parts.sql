SELECT l.part_num AS Part, p.name, CAST(sum(l.quantity) AS BIGINT) AS Frequency
FROM inventory_parts l JOIN parts p ON l.part_num = p.part_num GROUP BY l.part_num, p.name
ORDER BY Frequency DESC NULLS LAST, Part NULLS FIRST LIMIT 1
