WITH loads AS (
    SELECT loaded_month AS month, count(*) AS n FROM member_snapshots GROUP BY ALL
), downloads AS (
    SELECT fetched_at, loaded_month, count(*) AS n_rows,
           (SELECT n FROM loads ORDER BY abs(month - loaded_month), month LIMIT 1) AS usual_rows
    FROM stamped_exports
    GROUP BY fetched_at, loaded_month
)
SELECT *,
       loaded_month NOT IN (SELECT month FROM loads)
           AND fetched_at = min(fetched_at) OVER (PARTITION BY loaded_month) AS will_load,
       coalesce(n_rows < 0.8::DOUBLE * usual_rows, false) AS is_short
FROM downloads
