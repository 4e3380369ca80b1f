SELECT part_num AS Part, CAST(sum(quantity) AS BIGINT) AS Frequency FROM inventory_parts GROUP BY part_num
ORDER BY Frequency DESC NULLS LAST, Part NULLS FIRST
