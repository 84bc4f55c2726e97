WITH changes AS (
    SELECT b.label,
           list_filter(a.roles, lambda r: NOT list_contains(b.roles, r)) AS lost,
           list_filter(b.roles, lambda r: NOT list_contains(a.roles, r)) AS gained
    FROM traceable_people a
    JOIN traceable_people b ON b.email = a.email AND b.snapshot_month = a.next_month
),
losses AS (
    SELECT label, gained, unnest(if(len(lost) = 0, [NULL], lost)) AS from_role
    FROM changes
    WHERE len(lost) + len(gained) > 0
)
SELECT from_role, to_role, count(*) AS n_transitions, count(*) FILTER (label = 'female') AS n_female
FROM (SELECT *, unnest(if(len(gained) = 0, [NULL], gained)) AS to_role FROM losses)
GROUP BY ALL
