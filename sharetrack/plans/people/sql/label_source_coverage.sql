SELECT snapshot_month, label_source,
       count(*) AS n_people,
       count(DISTINCT first_name) AS n_names,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_month) AS share
FROM people
GROUP BY snapshot_month, label_source
