SELECT set_num, name, year, theme_id, num_parts, img_url FROM build_sets
