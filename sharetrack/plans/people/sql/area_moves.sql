WITH moves AS (
    SELECT a.area AS from_area, b.area AS to_area,
           count(*) AS n_moves, count(*) FILTER (b.label = 'female') AS n_female
    FROM traceable_people a
    JOIN traceable_people b ON b.email = a.email AND b.snapshot_month = a.next_month
    WHERE a.area <> b.area
    GROUP BY ALL
)
SELECT moves.*, moves.n_female - coalesce(back.n_female, 0) AS net_female
FROM moves LEFT JOIN moves back ON back.from_area = moves.to_area AND back.to_area = moves.from_area
