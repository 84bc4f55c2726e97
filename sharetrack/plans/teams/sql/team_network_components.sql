WITH RECURSIVE reached (origin, team) AS (
    SELECT team, team FROM latest_team_members
    UNION
    SELECT origin, neighbour FROM reached JOIN team_links USING (team) WHERE origin < neighbour
),
networks AS (
    SELECT team, min(origin) AS network_id FROM reached GROUP BY team
),
sizes AS (
    SELECT network_id,
           count(DISTINCT team) AS n_teams,
           count(DISTINCT email) AS n_people,
           count(DISTINCT email) FILTER (label = 'female') AS n_female
    FROM networks JOIN latest_team_members USING (team)
    GROUP BY ALL
)
SELECT team, (SELECT count(*) FROM team_links WHERE team_links.team = networks.team) AS n_links,
       network_id, n_teams, n_people, n_female
FROM networks JOIN sizes USING (network_id)
