WITH last_reports AS (
    SELECT area, start_date, end_date, loaded_month
    FROM dated_rows
    WHERE ident IS NOT NULL AND area IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ident, start_date ORDER BY loaded_month DESC, end_date DESC, area DESC) = 1
),
every_day AS (
    SELECT unnest(generate_series(min(loaded_month), max(loaded_month), INTERVAL 1 DAY))::DATE
               AS calendar_day
    FROM member_snapshots
)
SELECT area, calendar_day, count(*) AS n_memberships
FROM last_reports JOIN every_day
  ON calendar_day > start_date AND calendar_day < end_date
 AND calendar_day <= last_day(loaded_month)
GROUP BY ALL
