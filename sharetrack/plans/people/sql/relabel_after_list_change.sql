SELECT snapshot_month, first_name,
       CASE WHEN name_label IN ('female', 'male') THEN name_label ELSE 'unknown' END AS old_label,
       label AS new_label,
       count(*) AS n_people
FROM people
WHERE old_label <> label
GROUP BY ALL
