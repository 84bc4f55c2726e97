-- The people with an email, with their named roles and the place of their month.
SELECT *,
       list_distinct(list_filter(string_split(coalesce(role_list, ''), ', '), lambda r: r <> ''))
           AS roles
FROM people JOIN loaded_months ON loaded_month = snapshot_month
WHERE email <> ''
