WITH staff AS (
    SELECT snapshot_month, area, label,
           list_distinct(
               list_filter(string_split(coalesce(role_list, ''), ', '), lambda r: r <> ''))
               AS roles
    FROM people
    WHERE area IS NOT NULL
), parts AS (
    SELECT snapshot_month, area, label, 1 / greatest(len(roles), 1) AS weight,
           unnest(if(len(roles) = 0, [''], roles)) AS role_name
    FROM staff
), role_shares AS (
    SELECT snapshot_month, role_name, sum(if(label = 'female', weight, 0)) / sum(weight) AS share
    FROM parts
    GROUP BY ALL
), expected AS (
    SELECT snapshot_month, area, sum(weight * share) AS expected_female
    FROM parts JOIN role_shares USING (snapshot_month, role_name)
    GROUP BY ALL
)
SELECT snapshot_month, area, n_total, n_female, expected_female,
       100 * (n_female - expected_female) / n_total AS gap_points
FROM area_stats JOIN expected USING (snapshot_month, area)
WHERE n_total > 9
