WITH v AS (
  SELECT year, num_parts, row_number() OVER (PARTITION BY year ORDER BY num_parts) AS rn,
         count(*) OVER (PARTITION BY year) AS n
  FROM build_sets WHERE year IS NOT NULL AND num_parts IS NOT NULL
)
SELECT year, max(n) AS sets, max(CASE WHEN rn = ceil(n / 2.0) THEN num_parts END) AS median_parts, max(num_parts) AS max_parts
FROM v GROUP BY year
