SELECT 'areas' AS panel, series, area AS x_text, pct AS y_value FROM latest_area_chart
UNION ALL
SELECT 'roles', role_name, snapshot_month::VARCHAR, pct_female FROM role_trend_chart
UNION ALL
SELECT 'labour', age_code, quarter_code, pct_women FROM labour_market_by_age
UNION ALL
SELECT 'admissions', series, admission_year::VARCHAR, pct_women FROM admissions_share
UNION ALL
SELECT 'headlines', series, period_text, pct_women FROM dashboard_headlines
UNION ALL
SELECT unnest(['hires', 'hires', 'recruitment_shares', 'recruitment_shares']),
       unnest(['hires_women', 'hires_men', 'pct_women_hires', 'pct_women_applicants']),
       calendar_year::VARCHAR,
       unnest([hires_women, hires_men, pct_women_hires, pct_women_applicants])
FROM yearly_recruitment
