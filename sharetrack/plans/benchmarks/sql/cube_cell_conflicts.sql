SELECT occupation_code, measure_code, quarter_code, age_code, sex_code,
       count(*) AS n_responses,
       count(DISTINCT [cell_value]) AS n_values,
       first(cell_value ORDER BY fetched_at, response_id) AS oldest_value,
       last(cell_value ORDER BY fetched_at, response_id) AS newest_value,
       min(cell_value) AS min_value,
       max(cell_value) AS max_value
FROM flatten_labour_cubes JOIN labour_cubes USING (response_id)
GROUP BY ALL
HAVING n_values > 1
