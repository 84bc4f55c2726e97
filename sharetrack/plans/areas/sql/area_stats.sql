SELECT snapshot_month, area,
       count(*) AS n_total,
       count(*) FILTER (label = 'female') AS n_female,
       count(*) FILTER (label = 'unknown') AS n_unknown
FROM people
WHERE area IS NOT NULL
GROUP BY ALL
