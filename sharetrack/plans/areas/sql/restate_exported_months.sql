WITH member_snapshots AS (SELECT * FROM restated_history)
SELECT *, snapshot_month IN (SELECT loaded_month FROM stamped_exports) AS restated
FROM ({area_stats})
