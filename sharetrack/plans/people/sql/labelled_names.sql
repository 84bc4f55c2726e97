-- Every first name of the raw history, with its label and where that came from.
WITH sourced AS (
    SELECT first_name, name_label,
           CASE WHEN first_name IN (SELECT listed_name FROM listed_names WHERE list_name = 'male')
                THEN 'male_list'
                WHEN first_name IN (SELECT listed_name FROM listed_names WHERE list_name = 'female')
                THEN 'female_list'
                WHEN name_label IN ('female', 'male') THEN 'dictionary'
                WHEN name_label IS NOT NULL THEN 'ambiguous'
                WHEN coalesce(first_name, '') = '' THEN 'no_name'
                ELSE 'not_found' END AS label_source
    FROM (
        SELECT DISTINCT split_part(split_part(given_names, ' ', 1), '-', 1) AS first_name
        FROM member_snapshots
    ) LEFT JOIN name_dictionary USING (first_name)
)
SELECT *,
       CASE label_source
            WHEN 'male_list' THEN 'male'
            WHEN 'female_list' THEN 'female'
            WHEN 'dictionary' THEN name_label
            ELSE 'unknown' END AS label
FROM sourced
