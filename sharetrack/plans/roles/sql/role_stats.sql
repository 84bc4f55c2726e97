SELECT snapshot_month, role_name,
       sum(n_total)::BIGINT AS n_total,
       sum(n_female)::BIGINT AS n_female,
       sum(n_unknown)::BIGINT AS n_unknown
FROM area_role_stats
GROUP BY ALL
