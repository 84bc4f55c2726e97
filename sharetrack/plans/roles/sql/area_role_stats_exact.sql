SELECT snapshot_month, area, role_name,
       count(*) AS n_total,
       count(*) FILTER (label = 'female') AS n_female,
       count(*) FILTER (label = 'unknown') AS n_unknown
FROM role_holders
WHERE area IS NOT NULL AND role_name <> ''
GROUP BY ALL
