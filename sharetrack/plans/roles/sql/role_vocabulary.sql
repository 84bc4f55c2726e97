SELECT role_name,
       (row_number() OVER (ORDER BY role_name))::INTEGER AS role_order,
       count(*) AS n_person_months,
       count(DISTINCT role_list) AS n_lists,
       min(snapshot_month) AS first_month,
       max(snapshot_month) AS last_month
FROM role_holders
GROUP BY role_name
