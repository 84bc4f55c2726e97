SELECT occupation_code, quarter_code, response_id,
       max(cell_value) FILTER (sex_code = '0') AS n_both,
       max(cell_value) FILTER (sex_code = '2') AS n_women,
       100 * n_women / n_both AS pct_women
FROM flatten_labour_cubes JOIN labour_cubes USING (response_id)
WHERE measure_code = 'Lonsstakere' AND age_code = '999D'
GROUP BY occupation_code, quarter_code, response_id, fetched_at
HAVING n_both > 0 AND n_women IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY occupation_code ORDER BY quarter_code DESC, fetched_at DESC, response_id DESC) = 1
