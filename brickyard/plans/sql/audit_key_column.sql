WITH k AS (
  SELECT part_num, regexp_full_match(part_num, '[+-]?[0-9]+') AND TRY_CAST(part_num AS BIGINT) IS NOT NULL AS is_int FROM parts
)
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE part_num IS NULL) AS null_keys,
       count(*) FILTER (WHERE part_num IS NOT NULL AND NOT is_int) AS non_integer_keys,
       count(*) FILTER (WHERE is_int AND CAST(TRY_CAST(part_num AS BIGINT) AS VARCHAR) <> part_num) AS altered_keys,
       count(*) FILTER (WHERE length(part_num) > 20) AS too_long_keys
FROM k
