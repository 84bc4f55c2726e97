WITH careers AS (
    SELECT min(snapshot_month) FILTER (list_contains(roles, 'Utvikler')) AS entered,
           arg_min(label, snapshot_month) FILTER (list_contains(roles, 'Utvikler')) AS label,
           min(snapshot_month) FILTER (list_contains(roles, 'Tech lead')) AS promoted,
           max(snapshot_month) AS last_seen
    FROM traceable_people
    GROUP BY email
),
durations AS (
    SELECT label,
           date_diff('month', entered, coalesce(promoted, last_seen))::INTEGER AS duration_months,
           (sum(count(*)) OVER (PARTITION BY label ORDER BY duration_months DESC))::BIGINT
               AS n_at_risk,
           count(promoted) AS n_promoted,
           count(*) - count(promoted) AS n_censored
    FROM careers
    WHERE entered IS NOT NULL AND (promoted IS NULL OR promoted > entered)
    GROUP BY label, duration_months
)
SELECT *,
       product(1 - n_promoted / n_at_risk) OVER (PARTITION BY label ORDER BY duration_months)
           AS still_waiting
FROM durations
