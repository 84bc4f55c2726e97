WITH recent AS (
    SELECT * FROM member_snapshots
    WHERE loaded_month >= (SELECT max(loaded_month) FROM member_snapshots) - INTERVAL 11 MONTH
),
judged AS (
    SELECT *,
           snapshot_month NOT IN (SELECT loaded_month FROM recent)
           AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.ident = p.ident AND r.ident != '')
           AND NOT EXISTS (SELECT 1 FROM recent r WHERE r.email = p.email AND r.email != '')
               AS is_erased
    FROM people p
)
SELECT snapshot_month, if(is_erased, NULL, ident) AS ident, area, team, role_list, member_type,
       if(is_erased, NULL, first_name) AS first_name, label, is_erased
FROM judged
