SELECT p.part_cat_id AS category_id, c.name AS category, count(DISTINCT l.part_num) AS parts,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS pieces
FROM inventory_parts l JOIN parts p ON l.part_num = p.part_num LEFT JOIN part_categories c ON c.id = p.part_cat_id
GROUP BY 1, 2
