-- Every role tried as a pattern on every role list; is_found is null for an invalid pattern.
SELECT role_name, role_list, try(regexp_matches(role_list, role_name)) AS is_found
FROM (SELECT DISTINCT role_name FROM role_holders), (SELECT DISTINCT role_list FROM role_holders)
