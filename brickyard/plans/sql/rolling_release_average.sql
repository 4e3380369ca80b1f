WITH c AS (SELECT year, count(*) AS n FROM build_sets WHERE year IS NOT NULL GROUP BY year)
SELECT c.year, c.n AS SetsReleased, (c.n + coalesce(p1.n, 0) + coalesce(p2.n, 0)) / 3.0 AS avg3
FROM c LEFT JOIN c p1 ON p1.year = c.year - 1 LEFT JOIN c p2 ON p2.year = c.year - 2
