-- The downloaded rows with the month of their download.
SELECT *, date_trunc('month', fetched_at)::DATE AS loaded_month
FROM member_exports
