SELECT CAST(a.id AS VARCHAR) AS ParentID, a.name AS ParentTheme, b.name AS SubTheme, CAST(b.id AS VARCHAR) AS SubThemeID
FROM themes a LEFT JOIN themes b ON b.parent_id = a.id
