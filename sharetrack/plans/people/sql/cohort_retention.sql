WITH newcomers AS (
    SELECT email, min(snapshot_month) AS cohort_month, arg_min(label, snapshot_month) AS label
    FROM traceable_people
    GROUP BY email
    HAVING min(month_no) > 1
)
SELECT cohort_month, newcomers.label,
       date_diff('month', cohort_month, later.loaded_month)::INTEGER AS months_since,
       count(*) AS n_cohort,
       count(seen.email) AS n_present,
       count(seen.email) / count(*) AS retention
FROM newcomers
JOIN loaded_months later ON later.loaded_month >= cohort_month
LEFT JOIN traceable_people seen
  ON seen.email = newcomers.email AND seen.snapshot_month = later.loaded_month
GROUP BY ALL
