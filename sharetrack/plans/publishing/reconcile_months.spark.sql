-- What each of the five tables holds of every loaded month, side by side.
WITH loaded AS (
    SELECT loaded_month AS snapshot_month, count(*) AS n_raw_rows
    FROM raw_history GROUP BY loaded_month
),
cleaned AS (
    SELECT snapshot_month, count(*) AS n_people, count_if(area IS NULL) AS n_without_area
    FROM people GROUP BY snapshot_month
),
areas AS (
    SELECT snapshot_month, count(*) AS n_areas, sum(n_total) AS area_total
    FROM area_stats GROUP BY snapshot_month
),
roles AS (
    SELECT snapshot_month, count(*) AS n_roles, sum(n_total) AS role_total
    FROM role_stats GROUP BY snapshot_month
),
area_roles AS (
    SELECT snapshot_month, sum(n_total) AS area_role_total
    FROM area_role_stats GROUP BY snapshot_month
)
SELECT snapshot_month,
       n_raw_rows,
       coalesce(n_people, 0) AS n_people,
       coalesce(n_without_area, 0) AS n_without_area,
       coalesce(n_areas, 0) AS n_areas,
       coalesce(n_roles, 0) AS n_roles,
       coalesce(area_total, 0) AS area_total,
       coalesce(role_total, 0) AS role_total,
       coalesce(area_role_total, 0) AS area_role_total
FROM loaded
LEFT JOIN cleaned USING (snapshot_month)
LEFT JOIN areas USING (snapshot_month)
LEFT JOIN roles USING (snapshot_month)
LEFT JOIN area_roles USING (snapshot_month)
