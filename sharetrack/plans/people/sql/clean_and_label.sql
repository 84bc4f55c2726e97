SELECT snapshot_month, ident, area, team, role_list, member_type, first_name, label
FROM people
