SELECT population, team,
       count(*) FILTER (label = 'female') AS n_female,
       count(*) FILTER (label = 'male') AS n_male,
       count(*) FILTER (label = 'unknown') AS n_unknown,
       count(*) AS n_total
FROM (
    SELECT 'all' AS population, * FROM team_label_report
    UNION ALL
    SELECT 'developers', * FROM team_label_report WHERE role_list = 'Utvikler'
)
WHERE team IS NOT NULL AND label IS NOT NULL
GROUP BY ALL
