SELECT a.id AS ParentID, a.name AS ParentTheme, b.name AS SubTheme, b.id AS SubThemeID
FROM themes a LEFT JOIN themes b ON b.parent_id = a.id
