WITH seen AS (
    SELECT loaded_month FROM member_snapshots UNION SELECT loaded_month FROM stamped_exports
),
calendar AS (
    SELECT unnest(generate_series(min(loaded_month), max(loaded_month), INTERVAL 1 MONTH))::DATE
               AS calendar_month
    FROM seen
),
counted AS (
    SELECT calendar_month,
           (SELECT count(*) FROM member_snapshots WHERE loaded_month = calendar_month) AS n_rows,
           (SELECT count(DISTINCT fetched_at)
            FROM stamped_exports
            WHERE loaded_month = calendar_month)
               AS n_exports
    FROM calendar
)
SELECT *,
       CASE WHEN n_rows > 0 THEN 'loaded' WHEN n_exports > 0 THEN 'waiting' ELSE 'missing' END
           AS load_state
FROM counted
