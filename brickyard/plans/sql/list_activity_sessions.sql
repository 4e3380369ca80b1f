WITH d AS (SELECT DISTINCT list_id, change_id, changed_at FROM part_list_changes),
g AS (
  SELECT *, CASE WHEN lag(changed_at) OVER w IS NULL OR changed_at - lag(changed_at) OVER w >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS brk
  FROM d WINDOW w AS (PARTITION BY list_id ORDER BY changed_at, change_id)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY list_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT list_id, min(changed_at) AS session_start, max(changed_at) + INTERVAL 30 MINUTE AS session_end, count(*) AS changes
FROM s GROUP BY list_id, sid
