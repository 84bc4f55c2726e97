SELECT coalesce(admission_year, labour.calendar_year) AS calendar_year,
       unnest(['Tilbud studieplass', 'IT ansatte']) AS series,
       unnest([offers.pct_women, labour.pct_women]) AS pct_women,
       admission_year,
       labour.calendar_year AS labour_year
FROM admissions_share offers
FULL JOIN labour_market_yearly labour ON admission_year = labour.calendar_year
