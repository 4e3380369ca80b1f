WITH lines AS (
  SELECT DISTINCT * FROM inventory_parts
), keyed AS (
  SELECT l.*, CASE WHEN part_num IN (SELECT part_num FROM parts) THEN part_num
    ELSE (SELECT min(p.part_num) FROM parts p WHERE p.part_num = regexp_replace(l.part_num, '^\s+|\s+$', '', 'g')) END AS repaired
  FROM lines l
)
SELECT inventory_id, repaired AS part_num, color_id, quantity,
  CASE WHEN lower(is_spare) IN ('t', 'true') THEN true WHEN lower(is_spare) IN ('f', 'false') THEN false END AS is_spare, img_url
FROM keyed WHERE inventory_id IN (SELECT id FROM inventories) AND repaired IS NOT NULL AND quantity >= 1
