SELECT s.set_num, i.id, s.name, s.year, s.num_parts FROM build_sets s JOIN inventories i ON s.set_num = i.set_num ORDER BY i.id
