SELECT loaded_month AS snapshot_month, count(*) AS n_raw_rows,
       (SELECT count(*) FROM people WHERE snapshot_month = m.loaded_month) AS n_people,
       (SELECT count(*) FROM people WHERE snapshot_month = m.loaded_month AND area IS NULL)
           AS n_without_area,
       (SELECT count(*) FROM area_stats WHERE snapshot_month = m.loaded_month) AS n_areas,
       (SELECT count(*) FROM role_stats WHERE snapshot_month = m.loaded_month) AS n_roles,
       (SELECT coalesce(sum(n_total), 0)::BIGINT FROM area_stats
        WHERE snapshot_month = m.loaded_month) AS area_total,
       (SELECT coalesce(sum(n_total), 0)::BIGINT FROM role_stats
        WHERE snapshot_month = m.loaded_month) AS role_total,
       (SELECT coalesce(sum(n_total), 0)::BIGINT FROM area_role_stats
        WHERE snapshot_month = m.loaded_month) AS area_role_total
FROM member_snapshots m
GROUP BY loaded_month
