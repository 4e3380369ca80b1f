SELECT count(DISTINCT part_num) AS DistinctParts, count(DISTINCT color_id) AS DistinctColors FROM inventory_parts
