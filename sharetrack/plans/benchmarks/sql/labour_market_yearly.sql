SELECT left(quarter_code, 4)::INTEGER AS calendar_year, n_both, pct_women
FROM labour_market_by_age
WHERE age_code = '999D' AND regexp_full_match(quarter_code, '[0-9]{4}K1')
