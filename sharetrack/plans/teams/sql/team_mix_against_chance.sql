WITH chances AS (
    SELECT *, sum(women) OVER whole / sum(n) OVER whole AS p
    FROM team_counts
    WINDOW whole AS (PARTITION BY snapshot_month)
)
SELECT snapshot_month, k AS n_female,
       count(*) FILTER (women = k) AS observed_teams,
       sum(if(n < k, 0, ways * pow(p, k) * pow(1 - p, n - k))) AS expected_teams
FROM (SELECT *, unnest([0, 1, 2]) AS k, unnest([1, n, n * (n - 1) / 2]) AS ways FROM chances)
GROUP BY ALL
