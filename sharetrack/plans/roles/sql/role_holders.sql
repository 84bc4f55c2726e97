-- One row per person, month and distinct piece of their role list.
SELECT *, unnest(list_distinct(string_split(role_list, ', '))) AS role_name
FROM people
