-- One current row per month and email.
SELECT *, split_part(split_part(given_names, ' ', 1), '-', 1) AS first_name
FROM current_rows
QUALIFY row_number() OVER (
    PARTITION BY snapshot_month, email
    ORDER BY area DESC NULLS LAST, ident NULLS LAST, team NULLS LAST, role_list NULLS LAST,
             member_type NULLS LAST, given_names NULLS LAST) = 1
