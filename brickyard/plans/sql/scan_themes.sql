SELECT id, name, parent_id FROM themes
