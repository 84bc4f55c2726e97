WITH listed AS (
    SELECT ident, loaded_month,
           date_diff('month', lag(loaded_month) OVER (PARTITION BY ident ORDER BY loaded_month),
                     loaded_month) AS gap
    FROM (SELECT DISTINCT ident, loaded_month FROM member_snapshots WHERE ident IS NOT NULL)
)
SELECT ident, min(loaded_month) AS first_month, max(loaded_month) AS last_month,
       count(*) AS n_months
FROM (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY ident ORDER BY loaded_month) AS spell
    FROM listed
)
GROUP BY ident, spell
