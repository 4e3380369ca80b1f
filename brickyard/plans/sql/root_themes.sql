SELECT min(name) AS name, count(id) AS IDs, count(parent_id) AS ParentIDs
FROM themes WHERE parent_id IS NULL
GROUP BY lower(rtrim(name))
