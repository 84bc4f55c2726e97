WITH grouped AS (
    SELECT snapshot_month, 'area' AS grouped_by, area AS name, label FROM people
    UNION ALL
    SELECT snapshot_month, 'team', team, label FROM people
    UNION ALL
    SELECT snapshot_month, 'role', role_name, label FROM role_holders WHERE role_name <> ''
),
counted AS (
    SELECT snapshot_month, grouped_by, name,
           count(*) FILTER (label = 'female') AS f, count(*) FILTER (label = 'male') AS m
    FROM grouped
    WHERE name IS NOT NULL AND label <> 'unknown'
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(f / nullif(sum(f) OVER whole, 0) - m / nullif(sum(m) OVER whole, 0)) AS gap
    FROM counted
    WINDOW whole AS (PARTITION BY snapshot_month, grouped_by)
)
SELECT snapshot_month, grouped_by, count(*) AS n_groups,
       sum(f)::BIGINT AS n_female, sum(m)::BIGINT AS n_male, sum(gap) / 2 AS dissimilarity
FROM gaps
GROUP BY ALL
