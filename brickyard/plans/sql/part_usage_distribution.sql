WITH f AS (SELECT l.part_num AS Part, p.name, CAST(sum(l.quantity) AS BIGINT) AS Frequency
FROM inventory_parts l JOIN parts p ON l.part_num = p.part_num GROUP BY l.part_num, p.name), d AS (SELECT Frequency, count(*) AS Parts FROM f GROUP BY Frequency)
SELECT Frequency, Parts,
       CAST(sum(Parts) OVER (ORDER BY Frequency NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(Parts) OVER () AS CumulativeShare
FROM d ORDER BY Frequency NULLS FIRST
