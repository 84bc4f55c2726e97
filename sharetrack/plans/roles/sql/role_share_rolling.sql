WITH monthly AS (
    SELECT snapshot_month, role_name, member_type,
           count(*) AS n_people, count(*) FILTER (label = 'female') AS n_female
    FROM role_holders
    WHERE member_type IS NOT NULL AND role_name <> ''
    GROUP BY ALL
)
SELECT monthly.snapshot_month, role_name, member_type, monthly.n_people,
       count(*) AS n_months,
       sum(span.n_people)::BIGINT AS n_person_months,
       100 * sum(span.n_female) / sum(span.n_people) AS pct_female_12m
FROM monthly JOIN monthly span USING (role_name, member_type)
WHERE date_diff('month', span.snapshot_month, monthly.snapshot_month) BETWEEN 0 AND 11
GROUP BY ALL
