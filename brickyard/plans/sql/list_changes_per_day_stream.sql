WITH d AS (SELECT DISTINCT change_id, list_id, changed_at FROM part_list_changes),
b AS (SELECT *, CAST(floor(epoch_us(changed_at) / 86400000000) AS BIGINT) AS day_no FROM d)
SELECT make_timestamp(day_no * 86400000000) AS window_start, make_timestamp((day_no + 1) * 86400000000) AS window_end,
       list_id, count(*) AS changes
FROM b GROUP BY day_no, list_id
