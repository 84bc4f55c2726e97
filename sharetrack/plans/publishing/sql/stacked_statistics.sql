-- The three statistics tables as one.
SELECT 'area' AS stats_table, snapshot_month, area, NULL AS role_name, n_total, n_female, n_unknown
FROM area_stats
UNION ALL
SELECT 'role', snapshot_month, NULL, role_name, n_total, n_female, n_unknown FROM role_stats
UNION ALL
SELECT 'area_role', * FROM area_role_stats
