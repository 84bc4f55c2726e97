SELECT first_name, label, count(*) AS approx_rows
FROM member_snapshots JOIN labelled_names
  ON first_name = split_part(split_part(given_names, ' ', 1), '-', 1)
WHERE first_name <> ''
GROUP BY first_name, label
QUALIFY count(*) >= sum(count(*)) OVER () * 0.0025::DOUBLE
