-- People and women per month and team.
SELECT snapshot_month, team, count(*) AS n, count(*) FILTER (label = 'female') AS women
FROM people
WHERE team IS NOT NULL
GROUP BY ALL
