SELECT min(t.name) AS name, count(s.name) AS NumberOfSets
FROM build_sets s JOIN themes t ON s.theme_id = t.id
GROUP BY lower(rtrim(t.name))
ORDER BY NumberOfSets DESC, name NULLS FIRST
