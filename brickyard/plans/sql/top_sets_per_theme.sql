SELECT theme_id, CAST(rank AS INTEGER) AS rank, set_num, name, num_parts FROM (
  SELECT *, row_number() OVER (PARTITION BY theme_id ORDER BY num_parts DESC, set_num) AS rank
  FROM build_sets WHERE theme_id IS NOT NULL AND num_parts IS NOT NULL
) WHERE rank <= 3
