SELECT *, round_even(100 * n_people / n_total * 10, 0) / 10 AS pct
FROM (
    SELECT snapshot_month, area,
           unnest(['female', 'male', 'unknown']) AS label,
           unnest([n_female, n_total - n_female - n_unknown, n_unknown]) AS n_people,
           n_total
    FROM area_stats
)
