SELECT role_name,
       bool_and(is_found IS NOT NULL) AS valid_pattern,
       count(*) FILTER (list_contains(string_split(role_list, ', '), role_name)) AS n_exact,
       count(*) FILTER (contains(role_list, role_name)) AS n_substring,
       count(*) FILTER (is_found) AS n_pattern
FROM people JOIN role_searches USING (role_list)
GROUP BY ALL
