WITH marked AS (
    SELECT *,
           CASE WHEN n_total <= 9 THEN 'small'
                WHEN count(*) FILTER (n_total <= 9) OVER (
                         PARTITION BY snapshot_month, role_name) = 1
                 AND row_number() OVER (
                         PARTITION BY snapshot_month, role_name ORDER BY n_total, area) = 2
                THEN 'cover'
                ELSE 'shown' END AS cell_state
    FROM area_role_stats
)
SELECT snapshot_month, area, role_name, cell_state,
       if(cell_state = 'shown', n_total, NULL) AS n_total,
       if(cell_state = 'shown', n_female, NULL) AS n_female,
       if(cell_state = 'shown', n_unknown, NULL) AS n_unknown
FROM marked
