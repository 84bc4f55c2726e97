WITH entries AS (
    SELECT ident, start_date, min(loaded_month) AS first_seen
    FROM dated_rows
    WHERE ident IS NOT NULL
      AND start_date >= (SELECT min(loaded_month) FROM loaded_months)
      AND start_date < (SELECT max(loaded_month) FROM loaded_months)
    GROUP BY ALL
),
timed AS (
    SELECT ident, start_date,
           min(loaded_month) AS due_month,
           (count(*) FILTER (loaded_month < first_seen))::INTEGER AS snapshots_missed
    FROM entries JOIN loaded_months ON loaded_month > start_date
    GROUP BY ALL
)
SELECT due_month, snapshots_missed, count(*) AS n_entries
FROM timed
GROUP BY ALL
