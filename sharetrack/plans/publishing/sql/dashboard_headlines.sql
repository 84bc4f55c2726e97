WITH periods (series, period_text, year_no, women, total) AS (
    SELECT 'staff', strftime(snapshot_month, '%Y-%m'), 0, sum(n_female), sum(n_total)
    FROM area_stats
    GROUP BY snapshot_month
    UNION ALL
    SELECT 'labour_market', quarter_code, 0, n_women, n_both
    FROM labour_market_by_age
    WHERE age_code = '999D'
    UNION ALL
    SELECT 'admissions', admission_year::VARCHAR, admission_year, offers_women, offers_total
    FROM admissions_share
)
SELECT series, period_text, round_even(women / total * 100 * 10, 0) / 10 AS pct_women
FROM periods
WHERE total > 0
QUALIFY row_number() OVER (PARTITION BY series ORDER BY year_no DESC, period_text DESC) = 1
