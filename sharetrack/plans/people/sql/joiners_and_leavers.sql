WITH sides AS (
    SELECT a.snapshot_month, a.area, a.label, 'after' AS side, b.email IS NULL AS is_alone,
           a.area IS DISTINCT FROM b.area OR a.label <> b.label AS differs
    FROM traceable_people a
    LEFT JOIN traceable_people b ON b.email = a.email AND b.snapshot_month = a.previous_month
    WHERE a.previous_month IS NOT NULL
    UNION ALL
    SELECT a.next_month, a.area, a.label, 'before', b.email IS NULL,
           a.area IS DISTINCT FROM b.area OR a.label <> b.label
    FROM traceable_people a
    LEFT JOIN traceable_people b ON b.email = a.email AND b.snapshot_month = a.next_month
    WHERE a.next_month IS NOT NULL
)
SELECT snapshot_month, area, label,
       count(*) FILTER (side = 'before') AS n_before,
       count(*) FILTER (side = 'after' AND is_alone) AS n_joined,
       count(*) FILTER (side = 'before' AND is_alone) AS n_left,
       count(*) FILTER (side = 'after' AND NOT is_alone AND differs) AS n_moved_in,
       count(*) FILTER (side = 'before' AND NOT is_alone AND differs) AS n_moved_out,
       count(*) FILTER (side = 'after') AS n_after
FROM sides
GROUP BY ALL
