-- The open-ended memberships of the latest load, with the label of each person who has their ident.
-- Equal rows are carried as a number of copies, so an ident has at most three rows to join to,
-- however many people share it. An ident's distinct memberships are spread over salts, and its
-- labels are repeated for just the salts that it has, so a placeholder ident fills no one task.
WITH memberships AS (
    SELECT ident, team, role_list, pmod(xxhash64(team, role_list), :n_salts) AS salt,
           count(*) AS copies
    FROM {snapshots}
    WHERE loaded_month = :latest_load AND end_text IS NULL
    GROUP BY ident, team, role_list
),
labels AS (
    SELECT ident, label, count(*) AS copies
    FROM {latest_people}
    GROUP BY ident, label
),
salted_labels AS (
    SELECT ident, salt, label, copies
    FROM (SELECT DISTINCT ident, salt FROM memberships) JOIN labels USING (ident)
)
SELECT team, label, role_list,
       sum(memberships.copies * coalesce(salted_labels.copies, 1)) AS copies
FROM memberships LEFT JOIN salted_labels USING (ident, salt)
GROUP BY team, label, role_list
