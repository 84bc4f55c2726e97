-- The raw history after each exported month has been replaced by its fullest export.
SELECT * FROM member_snapshots
WHERE loaded_month NOT IN (SELECT loaded_month FROM stamped_exports)
UNION ALL
SELECT * EXCLUDE (fetched_at)
FROM stamped_exports
WHERE fetched_at IN (
    SELECT fetched_at
    FROM stamped_exports
    GROUP BY loaded_month, fetched_at
    QUALIFY row_number() OVER (
        PARTITION BY loaded_month ORDER BY count(*) DESC, fetched_at DESC) = 1
)
