SELECT final_team, snapshot_month,
       count(DISTINCT team) AS n_teams,
       count(*) AS n_total,
       count(*) FILTER (label = 'female') AS n_female
FROM people JOIN team_lineage USING (team)
GROUP BY ALL
