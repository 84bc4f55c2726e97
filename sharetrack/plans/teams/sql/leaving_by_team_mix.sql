WITH outcomes AS (
    SELECT now.label,
           least(women - (now.label = 'female')::INTEGER, 3)::INTEGER AS women_colleagues,
           later.email IS NULL AS has_left,
           later.email IS NOT NULL AND later.team IS DISTINCT FROM now.team AS has_moved
    FROM traceable_people now
    JOIN team_counts ON team_counts.snapshot_month = now.snapshot_month
                    AND team_counts.team = now.team
    LEFT JOIN traceable_people later ON later.email = now.email
                                    AND later.snapshot_month = now.next_month
    WHERE n > 4 AND now.next_month IS NOT NULL
)
SELECT label, women_colleagues,
       count(*) AS n_person_months,
       count(*) FILTER (has_moved) AS n_changed_team,
       count(*) FILTER (has_left) AS n_left,
       100::DOUBLE * n_left / n_person_months AS pct_left
FROM outcomes
GROUP BY label, women_colleagues
