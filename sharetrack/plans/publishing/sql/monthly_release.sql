WITH member_snapshots AS (SELECT * FROM load_monthly_snapshot)
SELECT * FROM ({dashboard_refresh})
