WITH typed AS (
    SELECT unnest(range(2005, 2025))::INTEGER AS admission_year,
           unnest([18.2, 18.9, 19.7, 20.2, 21.1, 21.6, 22.7, 23.4, 24.2, 25.1,
                   25.9, 26.6, 27.8, 28.4, 29.5, 30.3, 31.6, 32.2, 33.4, 34.6])::DOUBLE AS typed_pct
)
SELECT admission_year, typed_pct, pct_women AS computed_pct,
       round(pct_women - typed_pct, 1) AS difference
FROM typed LEFT JOIN admissions_share USING (admission_year)
