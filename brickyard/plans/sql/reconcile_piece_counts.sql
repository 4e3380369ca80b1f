WITH t AS (SELECT inventory_id, sum(quantity) AS q, count(*) AS nl FROM inventory_parts GROUP BY inventory_id)
SELECT s.set_num, i.id AS inventory_id, s.num_parts, CAST(t.q AS BIGINT) AS counted_parts,
       CASE WHEN i.id IS NULL THEN 'no_inventory' WHEN t.nl IS NULL THEN 'no_lines'
            WHEN t.q = s.num_parts THEN 'match' ELSE 'mismatch' END AS status
FROM build_sets s LEFT JOIN inventories i ON i.set_num = s.set_num LEFT JOIN t ON t.inventory_id = i.id
