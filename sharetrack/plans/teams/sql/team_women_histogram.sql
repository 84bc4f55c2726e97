SELECT population, n_female, count(*) AS n_teams
FROM team_composition
GROUP BY ALL
