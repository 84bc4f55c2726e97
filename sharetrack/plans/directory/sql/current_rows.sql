-- The rows that were loaded strictly between their dates.
SELECT * EXCLUDE (loaded_month), loaded_month AS snapshot_month
FROM dated_rows
WHERE start_date < loaded_month AND loaded_month < end_date
