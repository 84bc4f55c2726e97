WITH shown AS (
    SELECT *, round_even(n_female / n_total * 100, 0) AS female,
           round_even(n_unknown / n_total * 100, 0) AS unlabelled
    FROM area_stats
    WHERE snapshot_month = (SELECT max(snapshot_month) FROM area_stats) AND n_total > 9
)
SELECT area,
       unnest(['pct_female', 'pct_unknown']) AS series,
       unnest([female, unlabelled]) AS pct,
       n_total,
       (row_number() OVER (ORDER BY female + unlabelled, area))::INTEGER AS area_order,
       'uttrekk per ' || snapshot_month::TIMESTAMP AS title
FROM shown
