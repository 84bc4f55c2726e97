WITH points AS (
    SELECT area, 100 * n_female / n_total AS y,
           date_diff('month', (SELECT max(snapshot_month) FROM area_stats), snapshot_month) AS x
    FROM area_stats
    WHERE n_total > 9
),
lines AS (
    SELECT area, count(*) AS n_months, regr_intercept(y, x) AS now, 12 * regr_slope(y, x) AS yearly
    FROM points
    GROUP BY area
    HAVING count(*) >= 6
)
SELECT area, n_months,
       if(abs(now) < 1e-9, 0, now) AS fitted_pct,
       if(abs(yearly) < 1e-9, 0, yearly) AS points_per_year,
       if(abs(now + yearly) < 1e-9, 0, now + yearly) AS pct_in_a_year
FROM lines
