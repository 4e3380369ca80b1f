SELECT year, count(year) AS SetsReleased FROM build_sets GROUP BY year
