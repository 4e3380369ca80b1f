SELECT t.id, t.name, min(s.year) AS first_year, max(s.year) AS last_year,
       count(DISTINCT s.year) AS active_years, count(*) AS sets
FROM build_sets s JOIN themes t ON s.theme_id = t.id
GROUP BY t.id, t.name
