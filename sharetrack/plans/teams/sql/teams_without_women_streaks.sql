SELECT team,
       min(snapshot_month) AS first_month,
       max(snapshot_month) AS last_month,
       count(*) AS n_months,
       max(n) AS max_size,
       bool_or(next_month IS NULL) AS is_ongoing
FROM (
    SELECT *, month_no - row_number() OVER (PARTITION BY team ORDER BY month_no) AS island
    FROM team_counts JOIN loaded_months ON loaded_month = snapshot_month
    WHERE n > 4 AND women = 0
)
GROUP BY team, island
