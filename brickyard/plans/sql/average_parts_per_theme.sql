SELECT min(t.name) AS Theme, CAST(sum(s.num_parts) AS DOUBLE) / nullif(count(s.num_parts), 0) AS AverageParts
FROM build_sets s JOIN themes t ON s.theme_id = t.id
GROUP BY lower(rtrim(t.name))
ORDER BY AverageParts DESC NULLS LAST, Theme NULLS FIRST
