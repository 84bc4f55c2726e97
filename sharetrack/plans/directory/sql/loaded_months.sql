-- The loaded months, each with its place and its neighbours.
SELECT loaded_month,
       row_number() OVER (ORDER BY loaded_month) AS month_no,
       lag(loaded_month) OVER (ORDER BY loaded_month) AS previous_month,
       lead(loaded_month) OVER (ORDER BY loaded_month) AS next_month
FROM (SELECT DISTINCT loaded_month FROM member_snapshots)
