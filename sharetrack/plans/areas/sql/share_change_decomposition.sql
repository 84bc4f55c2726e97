WITH areas AS (
    SELECT area, snapshot_month,
           dense_rank() OVER (ORDER BY snapshot_month) AS month_no,
           n_total / sum(n_total) OVER (PARTITION BY snapshot_month) AS w,
           n_female / n_total AS s
    FROM area_stats
),
paired AS (
    SELECT coalesce(b.month_no, a.month_no + 1) AS month_no, coalesce(a.area, b.area) AS area,
           coalesce(a.w, 0) AS w0, coalesce(b.w, 0) AS w1,
           coalesce(a.s, b.s) AS s0, coalesce(b.s, a.s) AS s1
    FROM areas a FULL JOIN areas b ON b.area = a.area AND b.month_no = a.month_no + 1
)
SELECT snapshot_month, area,
       100 * (s1 - s0) * (w0 + w1) / 2 AS within_points,
       100 * (w1 - w0) * (s0 + s1) / 2 AS mix_points
FROM paired JOIN (SELECT DISTINCT month_no, snapshot_month FROM areas) USING (month_no)
WHERE month_no > 1
