SELECT loaded_month, area,
       count(*) FILTER (by_date AND end_text IS NULL) AS n_both,
       count(*) FILTER (by_date AND end_text IS NOT NULL) AS n_date_only,
       count(*) FILTER (NOT by_date AND end_text IS NULL) AS n_open_only,
       count(*) FILTER (NOT by_date AND end_text IS NOT NULL) AS n_neither
FROM (
    SELECT *, coalesce(start_date < loaded_month AND loaded_month < end_date, false) AS by_date
    FROM dated_rows
)
GROUP BY ALL
