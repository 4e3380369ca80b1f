SELECT year, count(year) AS SetsReleased FROM build_sets GROUP BY year
ORDER BY SetsReleased DESC, year ASC NULLS FIRST LIMIT 1
