-- What each table of the chain holds, and the task of the default order that brings it up to date.
SELECT 'raw_history' AS table_name, 1 AS fresh_from, count(*) AS n_rows,
       max(loaded_month) AS latest_month, NULL AS sum_total
FROM member_snapshots
UNION ALL SELECT 'people', 3, count(*), max(snapshot_month), NULL FROM people
UNION ALL SELECT 'area_stats', 5, count(*), max(snapshot_month), sum(n_total) FROM area_stats
UNION ALL SELECT 'role_stats', 5, count(*), max(snapshot_month), sum(n_total) FROM role_stats
UNION ALL SELECT 'area_role_stats', 5, count(*), max(snapshot_month), sum(n_total)
FROM area_role_stats
UNION ALL SELECT 'latest_area_chart', 6, count(*), max(title[13:22])::DATE, sum(n_total)
FROM latest_area_chart
UNION ALL SELECT 'role_trend_chart', 6, count(*), max(snapshot_month), sum(n_total)
FROM role_trend_chart
