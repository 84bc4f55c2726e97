WITH classed AS (
    SELECT loaded_month, email, area,
           CASE WHEN (coalesce(start_text, '') <> '' AND start_date IS NULL) OR end_date IS NULL
                THEN 'bad date'
                WHEN coalesce(start_text, '') = '' THEN 'no start'
                WHEN start_date >= loaded_month THEN 'not started'
                WHEN end_date <= loaded_month THEN 'ended'
                ELSE 'current' END AS class
    FROM dated_rows
),
emails AS (
    SELECT loaded_month, email, count(DISTINCT area) AS n_areas
    FROM classed
    WHERE class = 'current'
    GROUP BY ALL
),
kept AS (
    SELECT loaded_month, count(*) AS n_kept, count(email) FILTER (n_areas > 1) AS n_multi_area
    FROM emails
    GROUP BY ALL
)
SELECT loaded_month,
       count(*) AS n_rows,
       count(*) FILTER (class = 'bad date') AS n_bad_date,
       count(*) FILTER (class = 'no start') AS n_no_start,
       count(*) FILTER (class = 'not started') AS n_not_started,
       count(*) FILTER (class = 'ended') AS n_ended,
       count(*) FILTER (class = 'current') - coalesce(max(n_kept), 0) AS n_duplicate,
       coalesce(max(n_kept), 0) AS n_kept,
       count(*) FILTER (class = 'current' AND email IS NULL) AS n_null_email,
       coalesce(max(n_multi_area), 0) AS n_multi_area
FROM classed LEFT JOIN kept USING (loaded_month)
GROUP BY loaded_month
