SELECT snapshot_month,
       CASE grouping(area, cluster_name, team)
            WHEN 0 THEN 'team' WHEN 1 THEN 'cluster' WHEN 3 THEN 'area' ELSE 'all'
       END AS unit_level,
       area, cluster_name, team,
       count(DISTINCT [email]) AS n_total,
       count(DISTINCT [email]) FILTER (label = 'female') AS n_female,
       count(DISTINCT [email]) FILTER (label = 'unknown') AS n_unknown
FROM labelled_memberships
GROUP BY snapshot_month, ROLLUP (area, cluster_name, team)
