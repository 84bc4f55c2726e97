-- All the tenures of each group, whose quantiles the job estimates.
SELECT snapshot_month, member_type, label,
       list(snapshot_month - since ORDER BY since DESC) AS tenures
FROM traceable_people
JOIN (SELECT snapshot_month, email, min(start_date) AS since FROM current_rows GROUP BY ALL)
    USING (snapshot_month, email)
WHERE member_type IS NOT NULL
GROUP BY ALL
HAVING count(*) > 9
