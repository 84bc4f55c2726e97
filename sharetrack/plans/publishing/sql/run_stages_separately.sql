WITH states AS (
    SELECT false AS is_fresh, * FROM ({table_summaries})
    UNION ALL
    SELECT true, * FROM (
        WITH member_snapshots AS (SELECT * FROM load_monthly_snapshot)
        SELECT * FROM ({table_summaries})
    )
),
tasks(task_no, stage) AS (
    VALUES (1, 'load'), (2, 'aggregate'), (3, 'clean'),
           (4, 'charts'), (5, 'aggregate'), (6, 'charts')
)
SELECT task_no, stage, table_name, n_rows, latest_month, sum_total::BIGINT AS sum_total
FROM tasks JOIN states ON is_fresh = (task_no >= fresh_from)
