WITH shares AS (
    SELECT quarter_code, occupation_code,
           max(cell_value) FILTER (sex_code = '0') AS n_both,
           max(cell_value) FILTER (sex_code = '2') AS n_women,
           100 * n_women / n_both AS pct_women
    FROM upsert_labour_cells
    WHERE measure_code = 'Lonsstakere' AND age_code = '999D'
    GROUP BY quarter_code, occupation_code
    HAVING n_both > 9 AND n_women IS NOT NULL
)
SELECT *,
       (rank() OVER (PARTITION BY quarter_code ORDER BY pct_women DESC))::INTEGER
           AS occupation_rank,
       count(*) OVER (PARTITION BY quarter_code) AS n_occupations
FROM shares
