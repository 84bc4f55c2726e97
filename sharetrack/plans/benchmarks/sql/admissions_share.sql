SELECT *,
       round_even(offers_women / nullif(offers_total, 0) * 100 * 10, 0) / 10 AS pct_women,
       'Tilbud studieplass' AS series
FROM (
    SELECT admission_year, sum(offers_women) AS offers_women, sum(offers_total) AS offers_total
    FROM study_admissions
    WHERE admission_year IS NOT NULL AND NOT isnan(offers_women) AND NOT isnan(offers_total)
    GROUP BY admission_year
)
