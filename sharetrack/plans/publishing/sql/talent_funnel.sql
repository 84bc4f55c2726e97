WITH stages (calendar_year, stage, stage_order, n_women, n_total) AS (
    SELECT admission_year, 'offers', 1, offers_women, offers_total FROM admissions_share
    UNION ALL
    SELECT left(quarter_code, 4)::INTEGER, 'labour_market', 2, n_women, n_both
    FROM labour_market_by_age
    WHERE age_code = '999D' AND regexp_full_match(quarter_code, '[0-9]{4}K1')
    UNION ALL
    SELECT calendar_year, 'applicants', 3, applicants_women, applicants_total
    FROM yearly_recruitment
    UNION ALL
    SELECT calendar_year, 'hires', 4, hires_women, hires_total FROM yearly_recruitment
    UNION ALL
    SELECT year(snapshot_month)::INTEGER, 'developers', 5, n_female, n_total
    FROM role_stats
    WHERE role_name = 'Utvikler'
    QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY year(snapshot_month))
),
shares AS (
    SELECT *, 100 * n_women / n_total AS pct_women FROM stages WHERE n_total > 0
)
SELECT shares.*, shares.pct_women - earlier.pct_women AS step_points
FROM shares LEFT JOIN shares earlier
  ON earlier.calendar_year = shares.calendar_year AND earlier.stage_order = shares.stage_order - 1
