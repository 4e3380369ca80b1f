WITH c AS (SELECT year, count(*) AS n FROM build_sets WHERE year IS NOT NULL GROUP BY year)
SELECT c.year, c.n AS SetsReleased, coalesce(p.n, 0) AS previous, c.n - coalesce(p.n, 0) AS change,
       CASE WHEN coalesce(p.n, 0) <> 0 THEN CAST(c.n - p.n AS DOUBLE) / p.n END AS growth
FROM c LEFT JOIN c p ON p.year = c.year - 1
