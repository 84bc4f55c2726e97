WITH RECURSIVE placed AS (
    SELECT * FROM traceable_people WHERE area IS NOT NULL
),
rates AS (
    SELECT a.label, a.area AS from_area, b.area AS to_area,
           count(*) / sum(count(*)) OVER (PARTITION BY a.label, a.area) AS rate
    FROM placed a
    LEFT JOIN placed b
      ON b.email = a.email AND b.label = a.label AND b.snapshot_month = a.next_month
    WHERE a.next_month IS NOT NULL
    GROUP BY a.label, a.area, b.area
),
areas AS (
    SELECT b.area, b.label,
           count(*) FILTER (b.next_month IS NULL) AS headcount,
           count(*) FILTER (b.previous_month IS NOT NULL AND a.email IS NULL)
               / (SELECT greatest(count(next_month), 1) FROM loaded_months) AS inflow
    FROM placed b
    LEFT JOIN placed a
      ON b.email = a.email AND b.label = a.label AND b.snapshot_month = a.next_month
    GROUP BY b.area, b.label
),
steps (area, label, step_no, expected_people) AS (
    SELECT area, label, 0, headcount::DOUBLE FROM areas
    UNION ALL
    SELECT areas.area, areas.label, step_no + 1, inflow + sum(expected_people * coalesce(rate, 0))
    FROM steps
    JOIN areas ON areas.label = steps.label
    LEFT JOIN rates ON rates.label = steps.label AND from_area = steps.area AND to_area = areas.area
    WHERE step_no < 12
    GROUP BY areas.area, areas.label, step_no, inflow
)
SELECT * FROM steps WHERE step_no > 0
