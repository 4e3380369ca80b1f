SELECT regexp_replace(set_num, '-[^-]*$', '') AS base, count(*) AS variants, list_sort(list(set_num)) AS set_nums,
       min(year) AS first_year, max(year) AS last_year
FROM build_sets GROUP BY 1 HAVING count(*) >= 2
