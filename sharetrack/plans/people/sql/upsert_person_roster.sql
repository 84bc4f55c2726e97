SELECT email, ident, area, team, role_list, label,
       min(snapshot_month) OVER (PARTITION BY email) AS first_month,
       snapshot_month AS last_month,
       count(*) OVER (PARTITION BY email) AS n_months,
       snapshot_month = max(snapshot_month) OVER () AS is_active
FROM traceable_people
QUALIFY snapshot_month = max(snapshot_month) OVER (PARTITION BY email)
