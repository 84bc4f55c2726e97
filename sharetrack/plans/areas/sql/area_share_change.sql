WITH shown AS (
    SELECT snapshot_month, area, n_total, 100 * n_female / n_total AS pct_female
    FROM area_stats
    WHERE n_total > 9
)
SELECT shown.*,
       shown.pct_female - m.pct_female AS change_1m,
       shown.pct_female - y.pct_female AS change_12m,
       (rank() OVER (PARTITION BY shown.snapshot_month ORDER BY shown.pct_female DESC))::INTEGER
           AS area_rank
FROM shown
LEFT JOIN shown m
  ON m.area = shown.area AND m.snapshot_month = shown.snapshot_month - INTERVAL 1 MONTH
LEFT JOIN shown y
  ON y.area = shown.area AND y.snapshot_month = shown.snapshot_month - INTERVAL 1 YEAR
