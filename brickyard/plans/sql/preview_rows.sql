SELECT * FROM build_sets ORDER BY set_num LIMIT 5
