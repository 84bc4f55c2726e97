-- The current team rows of the latest load that have an email.
SELECT team, email, role_list, label
FROM labelled_memberships
WHERE snapshot_month = (SELECT max(loaded_month) FROM member_snapshots)
  AND team IS NOT NULL AND email <> ''
