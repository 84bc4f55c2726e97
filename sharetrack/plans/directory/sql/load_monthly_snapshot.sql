SELECT * FROM member_snapshots
UNION ALL
SELECT * EXCLUDE (fetched_at)
FROM stamped_exports
WHERE loaded_month NOT IN (SELECT loaded_month FROM member_snapshots)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY loaded_month)
