WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY snapshot_month, email) AS weight
    FROM (
        SELECT DISTINCT snapshot_month, email, area, label
        FROM labelled_memberships
        WHERE area IS NOT NULL
    )
)
SELECT snapshot_month, area,
       sum(weight) AS weight_total,
       coalesce(sum(weight) FILTER (label = 'female'), 0) AS weight_female,
       coalesce(sum(weight) FILTER (label = 'unknown'), 0) AS weight_unknown,
       coalesce(max(n_total), 0) AS n_published
FROM weighted LEFT JOIN area_stats USING (snapshot_month, area)
GROUP BY ALL
