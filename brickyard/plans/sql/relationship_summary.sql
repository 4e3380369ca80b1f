WITH links AS (SELECT DISTINCT rel_type, child_part_num, parent_part_num FROM part_relationships),
rows AS (SELECT rel_type, count(*) AS rows FROM part_relationships GROUP BY rel_type)
SELECT l.rel_type, max(r.rows) AS rows, count(*) AS links, count(DISTINCT l.child_part_num) AS children,
       count(DISTINCT l.parent_part_num) AS parents,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM links b WHERE b.rel_type = l.rel_type AND b.child_part_num = l.parent_part_num AND b.parent_part_num = l.child_part_num
       )) AS two_way_links
FROM links l JOIN rows r USING (rel_type)
GROUP BY l.rel_type
