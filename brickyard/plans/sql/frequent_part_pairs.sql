WITH inc AS (SELECT DISTINCT s.set_num, l.part_num FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num WHERE l.part_num IS NOT NULL),
n AS (SELECT count(DISTINCT set_num) AS n FROM inc),
fp AS (SELECT part_num FROM inc GROUP BY part_num HAVING count(*) >= 0.05 * (SELECT n FROM n)),
fi AS (SELECT * FROM inc WHERE part_num IN (SELECT part_num FROM fp))
SELECT a.part_num AS part_a, b.part_num AS part_b, count(*) AS support, count(*) / CAST((SELECT n FROM n) AS DOUBLE) AS share
FROM fi a JOIN fi b ON a.set_num = b.set_num AND a.part_num < b.part_num
GROUP BY 1, 2 HAVING count(*) >= 0.05 * (SELECT n FROM n)
