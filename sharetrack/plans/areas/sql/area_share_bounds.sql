SELECT *,
       CASE WHEN pct_low > pct_overall THEN 'above'
            WHEN pct_high < pct_overall THEN 'below'
            ELSE 'unclear' END AS verdict
FROM (
    SELECT snapshot_month, area, n_total,
           100 * n_female / n_total AS pct_low,
           100 * (n_female + n_unknown) / n_total AS pct_high,
           100 * n_female / nullif(n_total - n_unknown, 0) AS pct_labelled,
           100 * sum(n_female) OVER whole / nullif(sum(n_total - n_unknown) OVER whole, 0)
               AS pct_overall
    FROM area_stats
    WINDOW whole AS (PARTITION BY snapshot_month)
)
WHERE n_total > 9
