-- The exact figures that the sketches estimate.
SELECT area, year(loaded_month)::INTEGER AS calendar_year,
       count(*) AS n_rows, count(DISTINCT email) AS n_people
FROM member_snapshots
WHERE area IS NOT NULL AND email <> ''
GROUP BY CUBE (area, calendar_year)
