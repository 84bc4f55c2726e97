-- Every current row with the label of its person.
SELECT current_rows.*, label
FROM current_rows JOIN people
  ON people.snapshot_month = current_rows.snapshot_month
 AND people.email IS NOT DISTINCT FROM current_rows.email
