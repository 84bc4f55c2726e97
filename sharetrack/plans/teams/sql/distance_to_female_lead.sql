WITH RECURSIVE reached (team, n_hops, nearest_team) USING KEY (team) AS (
    SELECT DISTINCT team, 0, team
    FROM latest_team_members
    WHERE label = 'female'
      AND regexp_matches(role_list, '(^|[^A-Za-z])[Ll][Ee][Aa][Dd]($|[^A-Za-z])')
    UNION ALL
    SELECT neighbour, min(n_hops) + 1, min(nearest_team)
    FROM reached JOIN team_links USING (team)
    WHERE neighbour NOT IN (SELECT team FROM recurring.reached)
    GROUP BY neighbour
)
SELECT team, n_hops, nearest_team
FROM (SELECT DISTINCT team FROM latest_team_members) LEFT JOIN reached USING (team)
