SELECT snapshot_month, area, role_name,
       count(*) AS n_total,
       count(*) FILTER (label = 'female') AS n_female,
       count(*) FILTER (label = 'unknown') AS n_unknown
FROM people JOIN role_searches USING (role_list)
WHERE area IS NOT NULL AND is_found
GROUP BY ALL
