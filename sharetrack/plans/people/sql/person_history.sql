SELECT email,
       min(snapshot_month) AS valid_from,
       last(next_month ORDER BY snapshot_month) AS valid_to,
       area, team, role_list, member_type,
       count(*) AS n_months
FROM (
    SELECT *, month_no - row_number() OVER (
               PARTITION BY email, area, team, role_list, member_type ORDER BY month_no) AS island
    FROM traceable_people
)
GROUP BY email, area, team, role_list, member_type, island
