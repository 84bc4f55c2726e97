SELECT DISTINCT * EXCLUDE (fetched_at)
FROM stamped_exports
