WITH d AS (SELECT DISTINCT change_id, changed_at, received_at FROM part_list_changes),
x AS (SELECT CAST(floor(epoch_us(changed_at) / 86400000000) AS INTEGER) AS day_no,
             (epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0 AS delay FROM d)
SELECT CAST(DATE '1970-01-01' + day_no AS DATE) AS day, count(*) AS changes, count(*) FILTER (WHERE delay > 3600) AS late_changes,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM x GROUP BY day_no
