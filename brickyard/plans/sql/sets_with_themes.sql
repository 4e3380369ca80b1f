SELECT s.*, t.id, t.name AS theme_name, t.parent_id FROM build_sets s JOIN themes t ON s.theme_id = t.id
