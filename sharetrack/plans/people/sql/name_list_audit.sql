WITH entries AS (
    SELECT list_name, listed_name, count(*) AS n_lines,
           (SELECT count(*) FROM kept_rows WHERE first_name = listed_name) AS n_person_months
    FROM listed_names
    GROUP BY list_name, listed_name
)
SELECT list_name, listed_name AS first_name, n_lines, n_person_months,
       CASE WHEN list_name = 'female'
             AND listed_name IN (SELECT listed_name FROM listed_names WHERE list_name = 'male')
            THEN 'overruled_by_male_list'
            WHEN listed_name = '' THEN 'blank_line'
            WHEN name_label = list_name THEN 'repeats_dictionary'
            WHEN n_person_months = 0 THEN 'matches_nobody'
            WHEN name_label IN ('female', 'male') THEN 'reverses_dictionary'
            ELSE 'fills_gap' END AS effect
FROM entries LEFT JOIN name_dictionary ON name_dictionary.first_name = listed_name
WHERE list_name IN ('female', 'male')
