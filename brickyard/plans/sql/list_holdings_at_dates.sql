WITH valid AS (
  SELECT DISTINCT * FROM part_list_changes
  WHERE quantity IS NOT NULL AND NOT regexp_full_match(part_num, '\s*')
), dates AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
), ranked AS (
  SELECT as_of, v.*, row_number() OVER (PARTITION BY as_of, list_id, part_num, color_id ORDER BY changed_at DESC, change_id DESC) AS r
  FROM dates JOIN valid v ON v.changed_at <= as_of
)
SELECT as_of, list_id, part_num, color_id, quantity FROM ranked WHERE r = 1 AND quantity > 0
