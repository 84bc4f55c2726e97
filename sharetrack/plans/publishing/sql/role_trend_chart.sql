SELECT snapshot_month, role_name,
       list_position(['Jurist', 'Designer', 'Data scientist', 'Data engineer', 'Utvikler',
                      'Tech lead'],
                     role_name) AS role_order,
       round_even(n_female / n_total * 100, 0) AS pct_female,
       n_total
FROM role_stats
WHERE n_total > 9 AND role_order IS NOT NULL
