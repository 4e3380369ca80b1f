WITH valid AS (
  SELECT DISTINCT * FROM part_list_changes
  WHERE quantity IS NOT NULL AND NOT regexp_full_match(part_num, '\s*')
), at_once AS (
  SELECT list_id, part_num, color_id, changed_at, arg_max(quantity, change_id) AS quantity FROM valid GROUP BY ALL
), steps AS (
  SELECT *, lag(quantity, 1, 0) OVER (PARTITION BY list_id, part_num, color_id ORDER BY changed_at) AS before FROM at_once
), stretches AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY list_id, part_num, color_id ORDER BY changed_at) AS valid_to
  FROM steps WHERE greatest(quantity, 0) <> greatest(before, 0)
)
SELECT list_id, part_num, color_id, quantity, changed_at AS valid_from, valid_to FROM stretches WHERE quantity > 0
