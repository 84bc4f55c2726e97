WITH contents AS (
    SELECT loaded_month, ident, area, team,
           list_sort(list(DISTINCT [role_list, member_type, start_text, end_text])) AS content
    FROM member_snapshots
    WHERE ident IS NOT NULL
    GROUP BY ALL
),
sides AS (
    SELECT loaded_month, ident, area, team, content, 'added' AS side FROM contents
    UNION ALL
    SELECT next_month, ident, area, team, content, 'removed'
    FROM contents JOIN loaded_months USING (loaded_month)
)
SELECT loaded_month, ident, area, team, previous_month,
       CASE WHEN count(*) = 1 THEN min(side) ELSE 'changed' END AS change_kind
FROM sides JOIN loaded_months USING (loaded_month)
WHERE previous_month IS NOT NULL
GROUP BY loaded_month, ident, area, team, previous_month
HAVING count(*) = count(DISTINCT content)
