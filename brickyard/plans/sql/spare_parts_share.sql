WITH a AS (
  SELECT s.year,
         CAST(coalesce(sum(CASE WHEN lower(l.is_spare) IN ('t', 'true') AND l.quantity > 0 THEN l.quantity END), 0) AS BIGINT) AS spare_pieces,
         CAST(coalesce(sum(CASE WHEN lower(l.is_spare) IN ('f', 'false') AND l.quantity > 0 THEN l.quantity END), 0) AS BIGINT) AS other_pieces
  FROM inventory_parts l JOIN inventories i ON l.inventory_id = i.id JOIN build_sets s ON s.set_num = i.set_num WHERE s.year IS NOT NULL GROUP BY s.year
)
SELECT year, spare_pieces, other_pieces,
       CASE WHEN spare_pieces + other_pieces > 0 THEN CAST(spare_pieces AS DOUBLE) / (spare_pieces + other_pieces) END AS share
FROM a
