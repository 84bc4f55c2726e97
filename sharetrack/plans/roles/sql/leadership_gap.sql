WITH marked AS (
    SELECT *, regexp_matches(coalesce(role_list, ''), '(^|[^A-Za-z])[Ll][Ee][Aa][Dd]($|[^A-Za-z])')
                  AS leads
    FROM people
    WHERE area IS NOT NULL
),
counted AS (
    SELECT snapshot_month, area,
           count(*) FILTER (leads) AS n_leads,
           count(*) FILTER (leads AND label = 'female') AS n_female_leads,
           count(*) FILTER (NOT leads) AS n_others,
           count(*) FILTER (NOT leads AND label = 'female') AS n_female_others
    FROM marked
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_leads > 9 AND n_others > 9
            THEN 100 * n_female_leads / n_leads - 100 * n_female_others / n_others END AS gap_points
FROM counted
