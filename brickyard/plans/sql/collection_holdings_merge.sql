WITH valid AS (
  SELECT DISTINCT * FROM part_list_changes
  WHERE quantity IS NOT NULL AND NOT regexp_full_match(part_num, '\s*')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, part_num, color_id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM valid
)
SELECT list_id, part_num, color_id, quantity, changed_at, change_id FROM ranked WHERE r = 1 AND quantity > 0
