WITH RECURSIVE members AS (
    SELECT *,
           min(loaded_month) OVER (PARTITION BY team) AS first_month,
           max(loaded_month) OVER (PARTITION BY team) AS last_month,
           count(*) OVER (PARTITION BY team, loaded_month) AS n_members
    FROM (
        SELECT DISTINCT team, ident, loaded_month
        FROM member_snapshots
        WHERE team IS NOT NULL AND ident IS NOT NULL
    ) JOIN loaded_months USING (loaded_month)
),
successors AS (
    SELECT a.team, b.team AS successor
    FROM members a JOIN members b ON b.ident = a.ident AND b.loaded_month = a.next_month
    WHERE a.loaded_month = a.last_month AND b.loaded_month = b.first_month
    GROUP BY a.team, b.team, a.n_members
    HAVING 2 * count(*) > a.n_members
    QUALIFY row_number() OVER (PARTITION BY a.team ORDER BY count(*) DESC, b.team) = 1
),
walks (team, reached, n_steps) AS (
    SELECT DISTINCT team, team, 0 FROM members
    UNION ALL
    SELECT walks.team, successor, n_steps + 1
    FROM walks JOIN successors ON successors.team = reached
)
SELECT team, first_month, last_month, successor,
       arg_max(reached, n_steps) AS final_team, max(n_steps) AS n_steps
FROM (SELECT DISTINCT team, first_month, last_month FROM members)
JOIN walks USING (team)
LEFT JOIN successors USING (team)
GROUP BY ALL
