WITH populations (population) AS (
    SELECT unnest(['everyone', 'internal',
                   'Utvikler', 'Junior Utvikler', 'Senior Utvikler', 'Tech lead'])
),
latest AS (
    SELECT * FROM people QUALIFY snapshot_month = max(snapshot_month) OVER ()
),
counted AS (
    SELECT population,
           count(*) FILTER (label = 'female') AS f, count(*) FILTER (label = 'male') AS m
    FROM populations LEFT JOIN latest
      ON CASE population
              WHEN 'everyone' THEN true
              WHEN 'internal' THEN member_type = 'internal'
              ELSE list_contains(string_split(role_list, ', '), population) END
    GROUP BY ALL
)
SELECT population, unnest(['K', 'M']) AS slice_name, unnest([f, m]) AS n_people,
       unnest([f, m]) / nullif(f + m, 0) AS share
FROM counted
