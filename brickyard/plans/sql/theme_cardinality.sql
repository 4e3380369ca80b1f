SELECT count(DISTINCT id) AS IDs, count(DISTINCT parent_id) AS ParentIDs FROM themes
